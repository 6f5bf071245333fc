-- uses: item_shipments, domestic_flows, risky_origins
WITH RECURSIVE shipped AS (FROM item_shipments WHERE kg IS NOT NULL),
supply AS (
    SELECT year, item_code, iso, sum(made) AS made, sum(made) + sum(received) AS supply_kg,
           (iso IN (FROM risky_origins))::INT AS risky
    FROM (
        SELECT year, item_code, iso, production_kg AS made, 0 AS received FROM domestic_flows
        UNION ALL SELECT year, item_code, importer_iso, 0, kg FROM shipped
        UNION ALL SELECT year, item_code, exporter_iso, 0, 0 FROM shipped
    ) GROUP BY year, item_code, iso
),
shares AS (
    SELECT 0 AS step, year, item_code, iso, supply_kg, 0::DOUBLE AS risky_share FROM supply
    UNION ALL
    SELECT own.step + 1, s.year, s.item_code, s.iso, s.supply_kg,
           if(s.supply_kg = 0, risky, (risky * made + coalesce(sum(kg * sender.risky_share), 0)) / s.supply_kg)
    FROM shares own
    JOIN supply s USING (year, item_code, iso)
    LEFT JOIN shipped f ON f.year = s.year AND f.item_code = s.item_code AND f.importer_iso = s.iso
    LEFT JOIN shares sender ON sender.year = s.year AND sender.item_code = s.item_code AND sender.iso = f.exporter_iso
    WHERE own.step < 10
    GROUP BY own.step, s.year, s.item_code, s.iso, s.supply_kg, risky, made
)
SELECT * EXCLUDE (step) FROM shares WHERE step = 10
