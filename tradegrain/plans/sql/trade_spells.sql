-- uses: panel_in_force, latest_imports
WITH runs AS (
    SELECT data_set, importer_iso, exporter_iso, cmd_code, min(year) AS first_year, max(year) AS last_year,
           sum(primary_value) AS total_value, arg_max(policy, year) AS policy_at_end
    FROM (
        SELECT *, year - row_number() OVER (PARTITION BY data_set, importer_iso, exporter_iso, cmd_code ORDER BY year)
            AS run
        FROM panel_in_force
    )
    GROUP BY data_set, importer_iso, exporter_iso, cmd_code, run
)
SELECT * EXCLUDE (total_value, policy_at_end),
       row_number() OVER (PARTITION BY data_set, importer_iso, exporter_iso, cmd_code ORDER BY first_year)::INT
           AS spell_number,
       total_value,
       NOT EXISTS (FROM latest_imports i WHERE i.importer_iso = runs.importer_iso AND i.year = last_year + 1)
           AS is_censored,
       policy_at_end
FROM runs
