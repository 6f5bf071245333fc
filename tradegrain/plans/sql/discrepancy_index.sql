-- uses: mirror_gaps
SELECT exporter_iso, if(isnan(mean), NULL, mean) AS discrepancies_index, isnan(mean) AS is_undefined,
       row_number() OVER (ORDER BY round(mean, 12) DESC, exporter_iso)::INT AS place
FROM (SELECT exporter_iso, avg(gap) AS mean FROM mirror_gaps WHERE starts_with(cmd_code, '4403') GROUP BY ALL)
