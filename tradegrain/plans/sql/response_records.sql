-- uses: judged_responses
SELECT response_id, request_id, asked, unnest(json_extract(document, '$.data[*]')) AS record
FROM judged_responses WHERE usable
