-- uses: production_balance, item_shipments
SELECT iso, b.item_code, b.year, production * factor AS production_kg, coalesce(sum(kg), 0) AS export_kg,
       greatest(production_kg - export_kg, 0) AS domestic_kg, count(exporter_iso) - count(kg) AS unweighed_flows
FROM production_balance b
JOIN (
    SELECT item_code, max(kg_per_unit) AS factor FROM item_bridge
    WHERE isfinite(kg_per_unit) AND kg_per_unit > 0 GROUP BY ALL
) USING (item_code)
LEFT JOIN item_shipments s ON s.exporter_iso = iso AND s.item_code = b.item_code AND s.year = b.year
WHERE b.year BETWEEN 1996 AND 2023 AND production >= 0
GROUP BY 1, 2, 3, 4
