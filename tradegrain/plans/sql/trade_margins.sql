-- uses: panel_in_force
WITH lines AS (
    SELECT data_set, importer_iso, year, later.primary_value AS now, earlier.primary_value AS was
    FROM panel_in_force later
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM panel_in_force) earlier
        USING (data_set, importer_iso, year, exporter_iso, cmd_code)
)
SELECT data_set, importer_iso, year,
       count(*) FILTER (was IS NULL) AS new_lines, sum(if(was IS NULL, now, 0)) AS new_value,
       count(*) FILTER (now IS NULL) AS dropped_lines, sum(if(now IS NULL, was, 0)) AS dropped_value,
       count(now + was) AS kept_lines, sum(if(now + was IS NULL, 0, was)) AS kept_value_before,
       sum(if(now + was IS NULL, 0, now)) AS kept_value
FROM lines GROUP BY ALL HAVING count(now) > 0 AND count(was) > 0
