-- uses: passing_reports, requested_periods
SELECT try_cast(period AS INT) AS year, reporter_iso, flow_code, partner_iso, cmd_code,
       if(isfinite(net_wgt) AND net_wgt > 0, net_wgt, NULL) AS net_wgt, primary_value
FROM (
    SELECT * FROM passing_reports
    WHERE period IN (FROM requested_periods) AND regexp_full_match(cmd_code, '[0-9]{6}') AND reporter_iso <> partner_iso
    QUALIFY row_number() OVER (
        PARTITION BY period, reporter_iso, flow_code, partner_iso, cmd_code
        ORDER BY released_at DESC NULLS LAST, primary_value DESC NULLS LAST, net_wgt DESC NULLS LAST
    ) = 1
)
WHERE isfinite(primary_value) AND primary_value > 0
