-- uses: revised_by_vintage
SELECT vintage, try_cast(period AS INT) AS year, reporter_iso, flow_code, partner_iso, cmd_code,
       if(isfinite(net_wgt) AND net_wgt > 0, net_wgt, NULL) AS net_wgt, primary_value
FROM (
    FROM revised_by_vintage
    WHERE period IN (SELECT range::VARCHAR FROM range(1996, 2024)) AND flow_code IN ('M', 'X')
      AND regexp_full_match(cmd_code, '[0-9]{6}') AND reporter_iso <> partner_iso AND reporter_desc <> partner_desc
      AND NOT regexp_matches(reporter_iso || ' ' || partner_iso, 'XX|_X|\p{Nd}')
    QUALIFY row_number() OVER (
        PARTITION BY vintage, period, reporter_iso, flow_code, partner_iso, cmd_code
        ORDER BY released_at DESC NULLS LAST, primary_value DESC NULLS LAST, net_wgt DESC NULLS LAST
    ) = 1
)
WHERE isfinite(primary_value) AND primary_value > 0
