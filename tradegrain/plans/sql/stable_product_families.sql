-- uses: reconciled_flows
WITH RECURSIVE links AS (
    SELECT unnest([from_code, to_code]) AS code, unnest([to_code, from_code]) AS other
    FROM hs_successions WHERE to_code IS NOT NULL
),
reached AS (
    SELECT DISTINCT code, code AS other FROM links
    UNION SELECT reached.code, links.other FROM reached JOIN links ON links.code = reached.other
),
families AS (SELECT code AS cmd_code, min(other) AS smallest, count(*) AS size FROM reached GROUP BY ALL)
SELECT year, importer_iso, coalesce(smallest, cmd_code) AS family_code, coalesce(size, 1) AS family_size,
       count(DISTINCT cmd_code) AS traded_codes, sum(trade_value) AS trade_value
FROM reconciled_flows LEFT JOIN families USING (cmd_code) GROUP BY ALL
