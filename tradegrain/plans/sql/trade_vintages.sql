-- uses: latest_by_vintage
SELECT vintage, year, reporter_iso, flow_code, count(*) AS records, sum(primary_value) AS total_value
FROM latest_by_vintage WHERE vintage <> 9999 GROUP BY ALL
