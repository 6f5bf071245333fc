SELECT *,
       period <= '2023' AS passes_period,
       flow_code IN ('M', 'X') AS passes_flow,
       NOT regexp_matches(reporter_iso, 'XX|_X|\p{Nd}')
           AND NOT regexp_matches(partner_iso, 'XX|_X|\p{Nd}') AS passes_non_country,
       reporter_desc <> partner_desc AS passes_self_trade
FROM trade_reports
