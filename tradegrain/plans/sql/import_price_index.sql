-- uses: latest_reports
WITH lines AS (
    SELECT *, primary_value / net_wgt AS price FROM latest_reports WHERE flow_code = 'M' AND net_wgt IS NOT NULL
),
links AS (
    SELECT n.reporter_iso AS importer_iso, left(n.cmd_code, 2) AS chapter, n.year, count(*) AS matched_lines,
           sqrt(sum(n.price * o.net_wgt) / sum(o.primary_value) * sum(n.primary_value) / sum(o.price * n.net_wgt))
               AS price_link,
           sum(n.primary_value) / sum(o.primary_value) / price_link AS volume_link
    FROM lines n JOIN lines o USING (reporter_iso, partner_iso, cmd_code)
    WHERE o.year = n.year - 1 AND n.price <= 10 * o.price AND o.price <= 10 * n.price
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (run), min(year) OVER chain - 1 AS base_year,
       100 * product(price_link) OVER chain AS price_index, 100 * product(volume_link) OVER chain AS volume_index
FROM (SELECT *, year - row_number() OVER (PARTITION BY importer_iso, chapter ORDER BY year) AS run FROM links)
WINDOW chain AS (PARTITION BY importer_iso, chapter, run ORDER BY year)
