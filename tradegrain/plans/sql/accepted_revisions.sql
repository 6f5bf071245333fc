SELECT *, [period, reporter_iso, flow_code, partner_iso, cmd_code] AS record
FROM trade_revisions
WHERE period || reporter_iso || flow_code || partner_iso || cmd_code IS NOT NULL AND released_at IS NOT NULL
