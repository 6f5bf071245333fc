SELECT period, reporter_iso, flow_code, partner_iso, cmd_code,
       NOT regexp_matches(partner_iso, 'XX|_X|\p{Nd}') AS partner_is_country,
       regexp_full_match(cmd_code, '[0-9]{6}') AS is_subheading, starts_with(cmd_code, '4403') AS is_ranked_product
FROM trade_reports
