WITH chosen AS (
    SELECT * FROM trade_reports
    WHERE period || reporter_iso || flow_code || partner_iso || cmd_code IS NOT NULL AND isfinite(primary_value)
    QUALIFY row_number() OVER (
        PARTITION BY period, reporter_iso, flow_code, partner_iso, cmd_code
        ORDER BY released_at DESC NULLS LAST, primary_value DESC
    ) = 1
)
SELECT period, reporter_iso, flow_code, cmd_code, world.primary_value AS world_value, count(p.partner_iso) AS partners,
       coalesce(sum(p.primary_value), 0) AS partner_value,
       CASE WHEN 100 * abs(world_value - partner_value) <= abs(world_value) THEN 'ok'
            WHEN world_value > partner_value THEN 'unallocated' ELSE 'excess' END AS status
FROM (FROM chosen WHERE partner_iso = 'W00') world
LEFT JOIN (FROM chosen WHERE partner_iso <> 'W00') p USING (period, reporter_iso, flow_code, cmd_code)
GROUP BY 1, 2, 3, 4, 5
