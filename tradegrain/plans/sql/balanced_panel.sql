-- uses: panel_in_force, latest_imports
SELECT data_set, year, importer_iso, exporter_iso, cmd_code, coalesce(p.primary_value, 0) AS primary_value,
       p.primary_value IS NULL AS is_filled, coalesce(year >= links.start_year, false)::INT AS policy
FROM (SELECT DISTINCT data_set, importer_iso, exporter_iso, cmd_code, start_year FROM panel_in_force) links
JOIN (SELECT DISTINCT importer_iso, year FROM latest_imports) USING (importer_iso)
JOIN (SELECT DISTINCT cmd_code, year FROM latest_imports) USING (cmd_code, year)
LEFT JOIN panel_in_force p USING (data_set, year, importer_iso, exporter_iso, cmd_code)
