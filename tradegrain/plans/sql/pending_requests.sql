-- uses: judged_responses
SELECT request_id, count(*) OVER request AS attempts, http_status AS last_status, landed_at AS last_landed_at,
       asked.reporter_iso, asked.periods, asked.cmd_codes,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
           ELSE 'bad_body' END AS reason
FROM judged_responses
WINDOW request AS (PARTITION BY request_id)
QUALIFY NOT bool_or(usable) OVER request AND row_number() OVER (request ORDER BY landed_at DESC, response_id DESC) = 1
