-- uses: latest_reports
SELECT year, coalesce(reporter_iso, '(all)') AS reporter_iso, product_code, digits, count(*) AS records,
       sum(if(flow_code = 'M', primary_value, 0)) AS import_value,
       sum(if(flow_code = 'X', primary_value, 0)) AS export_value
FROM (
    SELECT *, unnest([cmd_code, left(cmd_code, 4), left(cmd_code, 2), 'TOTAL']) AS product_code,
           unnest([6, 4, 2, 0]) AS digits
    FROM latest_reports
) r
GROUP BY year, product_code, digits, ROLLUP (r.reporter_iso)
