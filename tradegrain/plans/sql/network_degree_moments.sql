-- uses: heading_flows
WITH degrees AS (
    SELECT year, heading, 'exporter' AS side, count(*) AS degree FROM heading_flows GROUP BY year, heading, exporter_iso
    UNION ALL SELECT year, heading, 'importer', count(*) FROM heading_flows GROUP BY year, heading, importer_iso
)
SELECT year, heading, side, count(*) AS traders, avg(degree) AS mean_degree, max(degree) AS max_degree,
       avg(d ** 2) AS degree_variance,
       round(avg(d ** 3) / nullif(avg(d ** 2), 0) ** 1.5, 9) AS degree_skewness,
       round(avg(d ** 4) / nullif(avg(d ** 2), 0) ** 2 - 3, 9) AS degree_kurtosis
FROM (SELECT *, degree - avg(degree) OVER (PARTITION BY year, heading, side) AS d FROM degrees)
GROUP BY ALL
