-- uses: response_extract, dated_coverage, requested_periods
WITH products AS (SELECT DISTINCT data_set, code AS cmd_code FROM dated_coverage WHERE code IS NOT NULL),
selected AS (
    SELECT data_set, r.* FROM response_extract r JOIN products USING (cmd_code)
    WHERE period IN (SELECT period FROM requested_periods) AND flow_code IN ('M', 'X')
),
checks AS (
    SELECT data_set,
           29 + 2 + (SELECT count(*) FROM products p WHERE p.data_set = s.data_set)
           - count(DISTINCT period) - count(DISTINCT flow_code) - count(DISTINCT cmd_code) AS missing_values
    FROM selected s GROUP BY data_set
)
SELECT *, missing_values = 0 AS published FROM selected JOIN checks USING (data_set)
