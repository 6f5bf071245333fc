-- uses: panel_in_force, risky_origins
WITH sales AS (
    SELECT exporter_iso, year, exporter_iso IN (FROM risky_origins) AS risky_origin,
           sum(if(policy = 1, primary_value, 0)) AS in_force_value,
           sum(if(start_year > year, primary_value, 0)) AS pending_value,
           sum(if(start_year IS NULL, primary_value, 0)) AS free_value, free_value / sum(primary_value) AS free_share
    FROM panel_in_force WHERE data_set = 'regulated' GROUP BY exporter_iso, year
)
SELECT sales.*, earlier.free_share AS previous_free_share
FROM sales LEFT JOIN sales earlier ON earlier.exporter_iso = sales.exporter_iso AND earlier.year = sales.year - 1
