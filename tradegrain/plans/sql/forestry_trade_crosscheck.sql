-- uses: production_balance, latest_reports, item_correspondence
WITH stated AS (
    SELECT iso, item_code, year, 1000 * export_value AS forestry_usd
    FROM production_balance WHERE year BETWEEN 1996 AND 2023 AND export_value IS NOT NULL
),
declared AS (
    SELECT reporter_iso AS iso, item_code, year, sum(primary_value * item_share) AS customs_usd
    FROM latest_reports JOIN item_correspondence USING (cmd_code) WHERE flow_code = 'X' GROUP BY ALL
)
SELECT *, CASE WHEN customs_usd IS NULL THEN 'forestry' WHEN forestry_usd IS NULL THEN 'customs'
    ELSE 'both' END AS found_in,
       round((coalesce(customs_usd, 0) - coalesce(forestry_usd, 0))
             / nullif(coalesce(customs_usd, 0) + coalesce(forestry_usd, 0), 0), 9) AS gap_index
FROM stated FULL JOIN declared USING (iso, item_code, year)
