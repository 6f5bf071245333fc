SELECT DISTINCT period, cmd_code FROM trade_reports ORDER BY period NULLS FIRST, cmd_code NULLS FIRST
