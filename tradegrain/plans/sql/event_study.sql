-- uses: panel_in_force, risky_origins
WITH changes AS (
    SELECT data_set, exporter_iso, cmd_code, base.start_year, base.year + 1 AS s, other.year - s AS event_year,
           ln(other.primary_value / base.primary_value) AS change
    FROM panel_in_force base JOIN panel_in_force other USING (data_set, importer_iso, exporter_iso, cmd_code)
    WHERE event_year BETWEEN -5 AND 5 AND event_year <> -1
),
controls AS (
    SELECT data_set, cmd_code, s, event_year, avg(change) AS usual FROM changes
    WHERE start_year IS NULL GROUP BY ALL
)
SELECT data_set, exporter_iso IN (FROM risky_origins) AS risky_origin, event_year, count(*) AS links,
       avg(change - usual) AS effect
FROM changes JOIN controls USING (data_set, cmd_code, s, event_year)
WHERE start_year = s GROUP BY 1, 2, 3
