-- uses: production_extract
SELECT area_code_iso3 AS iso, item_code, try_cast(year AS INT) AS year,
       max(value) FILTER (element = 'Production') AS production,
       max(value) FILTER (element = 'Import Quantity') AS import_quantity,
       max(value) FILTER (element = 'Export Quantity') AS export_quantity,
       max(value) FILTER (element = 'Import Value') AS import_value,
       max(value) FILTER (element = 'Export Value') AS export_value,
       production + coalesce(import_quantity, 0) - coalesce(export_quantity, 0) AS consumption
FROM production_extract
WHERE regexp_full_match(year, '[0-9]{4}') AND isfinite(value) AND NOT regexp_matches(area_code_iso3, 'XX|_X|\p{Nd}')
GROUP BY 1, 2, 3
