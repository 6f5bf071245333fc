SELECT period, reporter_iso, flow_code, partner_iso, cmd_code,
       if(regexp_full_match(period, '[0-9]{4}'), try_cast(period AS INT), NULL) AS year
FROM trade_reports
