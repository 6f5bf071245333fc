-- uses: heading_flows, panel_in_force, risky_origins
WITH onward AS (
    SELECT year, left(cmd_code, 4) AS heading, exporter_iso, importer_iso, sum(primary_value) AS value
    FROM panel_in_force WHERE data_set = 'regulated' AND policy = 1 GROUP BY ALL
)
SELECT inward.year, inward.exporter_iso AS origin_iso, inward.importer_iso AS hub_iso,
       onward.importer_iso AS destination_iso, count(*) AS headings,
       sum(least(inward.value, onward.value)) AS possible_value
FROM heading_flows inward
JOIN onward ON onward.year = inward.year AND onward.heading = inward.heading
    AND onward.exporter_iso = inward.importer_iso
WHERE origin_iso IN (FROM risky_origins) AND destination_iso <> origin_iso
  AND hub_iso NOT IN (FROM risky_origins UNION SELECT reporter_iso FROM countries)
GROUP BY ALL
