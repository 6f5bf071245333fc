-- uses: clean_trade, policy_coverage
SELECT r.*, (code IS NOT NULL)::INT AS policy
FROM clean_trade r
LEFT JOIN policy_coverage c ON c.reporter_iso = r.reporter_iso AND year_implementation = period AND code = cmd_code
