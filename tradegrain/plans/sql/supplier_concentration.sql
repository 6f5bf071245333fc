-- uses: heading_flows, risky_origins
SELECT year, importer_iso, heading, count(*) AS suppliers, sum(value) AS total_value,
       sum(share * share) AS concentration,
       sum(if(exporter_iso IN (FROM risky_origins), share, 0)) AS risky_share
FROM (SELECT *, value / sum(value) OVER (PARTITION BY year, importer_iso, heading) AS share FROM heading_flows)
GROUP BY year, importer_iso, heading
