-- uses: mirror_gaps
SELECT exporter_iso, count(*) AS flow_rows, count(*) FILTER (NOT isfinite(gap)) AS undefined_rows,
       avg(gap) FILTER (isfinite(gap)) AS defined_index
FROM mirror_gaps WHERE starts_with(cmd_code, '4403') GROUP BY ALL
