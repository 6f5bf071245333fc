-- uses: all_coverage, requested_periods
SELECT product_group, r.*
FROM trade_reports r JOIN (SELECT DISTINCT product_group, code FROM all_coverage) ON code = cmd_code
WHERE period IN (SELECT period FROM requested_periods) AND flow_code IN ('M', 'X')
