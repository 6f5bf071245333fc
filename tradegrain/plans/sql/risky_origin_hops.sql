-- uses: heading_flows, risky_origins
WITH RECURSIVE traders AS (
    SELECT DISTINCT year, heading, unnest([exporter_iso, importer_iso]) AS iso
    FROM heading_flows
),
reached(year, heading, iso, hops, nearest_origin) USING KEY (year, heading, iso) AS (
    SELECT year, heading, iso, 0, iso FROM traders WHERE iso IN (FROM risky_origins)
    UNION ALL
    SELECT f.year, f.heading, f.importer_iso, min(r.hops) + 1, min(r.nearest_origin)
    FROM reached r
    JOIN heading_flows f ON f.year = r.year AND f.heading = r.heading AND f.exporter_iso = r.iso
    ANTI JOIN recurring.reached seen ON seen.year = f.year AND seen.heading = f.heading AND seen.iso = f.importer_iso
    GROUP BY f.year, f.heading, f.importer_iso
)
SELECT * FROM reached
