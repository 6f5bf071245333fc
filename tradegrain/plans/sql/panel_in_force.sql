-- uses: latest_imports, dated_coverage
SELECT data_set, latest_imports.*, start_year, coalesce(year >= start_year, false)::INT AS policy
FROM latest_imports
JOIN (SELECT DISTINCT data_set, code AS cmd_code FROM dated_coverage) USING (cmd_code)
LEFT JOIN (
    SELECT data_set, reporter_iso AS importer_iso, code AS cmd_code, min(listed_year) AS start_year
    FROM dated_coverage GROUP BY ALL
) USING (data_set, importer_iso, cmd_code)
