-- uses: reconciled_flows, dated_coverage, risky_origins
WITH starts AS (
    SELECT reporter_iso AS importer_iso, min(listed_year) AS market
    FROM dated_coverage WHERE data_set = 'regulated' GROUP BY ALL
),
sales AS (
    SELECT *, if(left(cmd_code, 4) BETWEEN '4401' AND '4407', 0, trade_value) AS processed,
           market = start_year AS treated, market IS NULL AS free, year >= start_year AS later
    FROM reconciled_flows LEFT JOIN starts USING (importer_iso)
    JOIN (SELECT DISTINCT market AS start_year FROM starts) ON year - start_year BETWEEN -3 AND 2
    WHERE left(cmd_code, 2) IN (SELECT left(code, 2) FROM policy_coverage)
)
SELECT exporter_iso, start_year, exporter_iso IN (SELECT iso FROM risky_origins) AS risky_origin,
       sum(processed) FILTER (treated AND NOT later) / sum(trade_value) FILTER (treated AND NOT later) AS share_before,
       sum(processed) FILTER (treated AND later) / sum(trade_value) FILTER (treated AND later) AS share_after,
       sum(processed) FILTER (free AND NOT later) / sum(trade_value) FILTER (free AND NOT later) AS free_share_before,
       sum(processed) FILTER (free AND later) / sum(trade_value) FILTER (free AND later) AS free_share_after,
       round((share_after - share_before) - (free_share_after - free_share_before), 9) AS shift
FROM sales GROUP BY exporter_iso, start_year HAVING bool_or(treated)
