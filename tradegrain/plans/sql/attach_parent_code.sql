-- uses: clean_trade, policy_coverage
SELECT clean_trade.* EXCLUDE (net_wgt, primary_value), parent_code, net_wgt, primary_value
FROM clean_trade LEFT JOIN (SELECT DISTINCT code, parent_code FROM policy_coverage) ON code = cmd_code
