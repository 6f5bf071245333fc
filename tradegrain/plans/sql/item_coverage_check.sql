WITH requested AS (
    SELECT DISTINCT domain_code, code AS item_code FROM forestry_codes
    WHERE dimension = 'item' AND NOT contains(code, '>')
),
observed AS (
    SELECT domain_code, coalesce(item_code, '(null)') AS item_code, count(*) AS n
    FROM forestry_stats GROUP BY 1, 2
)
SELECT domain_code, item_code,
       CASE WHEN n IS NULL THEN 'missing' WHEN requested.item_code IS NULL THEN 'unexpected' ELSE 'ok' END AS status,
       coalesce(n, 0) AS row_count
FROM requested FULL JOIN observed USING (domain_code, item_code)
