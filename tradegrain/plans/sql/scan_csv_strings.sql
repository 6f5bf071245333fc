SELECT nullif(period, '') AS period, nullif(reporter_iso, '') AS reporter_iso, nullif(flow_code, '') AS flow_code,
       nullif(partner_iso, '') AS partner_iso, nullif(cmd_code, '') AS cmd_code
FROM trade_reports
