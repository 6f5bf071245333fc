-- uses: reconciled_flows, item_correspondence, domestic_flows
WITH prices AS (SELECT cmd_code, year, trade_value / net_wgt AS price FROM reconciled_flows WHERE net_wgt IS NOT NULL),
yearly AS (
    SELECT cmd_code, year, list_sort(list(price))[1 + count(*) // 2] AS price FROM prices
    GROUP BY ALL HAVING count(*) >= 5
),
overall AS (SELECT cmd_code, list_sort(list(price))[1 + count(*) // 2] AS price FROM prices GROUP BY ALL),
shipments AS (
    SELECT item_code, year, exporter_iso, importer_iso,
           coalesce(net_wgt, trade_value / yearly.price, trade_value / overall.price) * item_share AS kg
    FROM reconciled_flows JOIN item_correspondence USING (cmd_code)
    LEFT JOIN yearly USING (cmd_code, year) LEFT JOIN overall USING (cmd_code)
),
cells AS (
    SELECT item_code, year, exporter_iso, importer_iso, sum(kg) AS kg FROM shipments
    GROUP BY ALL HAVING count(shipments.kg) = count(*)
    UNION ALL
    SELECT d.item_code, d.year, iso, iso, production_kg - coalesce(sum(kg), 0)
    FROM domestic_flows d LEFT JOIN shipments s ON exporter_iso = iso AND s.item_code = d.item_code AND s.year = d.year
    GROUP BY d.item_code, d.year, iso, production_kg HAVING count(kg) = count(exporter_iso)
)
SELECT * FROM cells WHERE kg > 0
