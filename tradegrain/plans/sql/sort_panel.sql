-- uses: clean_trade
SELECT * FROM clean_trade WHERE flow_code = 'M'
ORDER BY period, reporter_iso, partner_iso, cmd_code NULLS FIRST, primary_value NULLS FIRST
