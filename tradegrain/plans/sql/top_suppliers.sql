-- uses: regulated_pairs
WITH ranked AS (
    SELECT year, importer_iso, row_number() OVER (market ORDER BY round(trade_value, 3) DESC, exporter_iso)::INT
        AS place,
           exporter_iso, trade_value, trade_value / sum(trade_value) OVER market AS value_share
    FROM regulated_pairs WINDOW market AS (PARTITION BY year, importer_iso)
)
SELECT ranked.*, earlier.place AS previous_place
FROM ranked
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM ranked) earlier USING (year, importer_iso, exporter_iso)
WHERE ranked.place <= 5
