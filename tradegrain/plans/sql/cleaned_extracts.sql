-- uses: clean_trade, all_coverage, requested_periods
SELECT product_group, clean_trade.*
FROM clean_trade JOIN (SELECT DISTINCT product_group, code FROM all_coverage) ON code = cmd_code
WHERE period IN (SELECT period FROM requested_periods)
