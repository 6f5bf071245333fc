-- uses: mirror_gaps
SELECT exporter_iso, avg(gap) AS discrepancies_index FROM mirror_gaps WHERE isfinite(gap) GROUP BY ALL
