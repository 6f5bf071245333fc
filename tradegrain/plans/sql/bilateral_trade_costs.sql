-- uses: weighed_trade_cells, dated_coverage, item_correspondence
WITH laws AS (
    SELECT item_code, reporter_iso AS importer_iso, min(listed_year) AS start_year
    FROM dated_coverage JOIN item_correspondence ON code = cmd_code WHERE data_set = 'regulated' GROUP BY ALL
),
cells AS (
    SELECT item_code, year, exporter_iso, importer_iso, kg, coalesce(year >= start_year, false)::INT AS policy
    FROM weighed_trade_cells LEFT JOIN laws USING (item_code, importer_iso)
),
home AS (SELECT item_code, year, exporter_iso, kg FROM cells WHERE exporter_iso = importer_iso),
costs AS (
    SELECT item_code, year, iso_a, iso_b, kg_a_to_b, kg_b_to_a, there.policy + back.policy AS regulated_directions,
           (home_a * home_b / (kg_a_to_b * kg_b_to_a)) ** (1 / 14) - 1 AS tariff_equivalent
    FROM cells there(item_code, year, iso_a, iso_b, kg_a_to_b)
    JOIN cells back(item_code, year, iso_b, iso_a, kg_b_to_a) USING (item_code, year, iso_a, iso_b)
    LEFT JOIN home a(item_code, year, iso_a, home_a) USING (item_code, year, iso_a)
    LEFT JOIN home b(item_code, year, iso_b, home_b) USING (item_code, year, iso_b)
    WHERE iso_a < iso_b
)
SELECT *, if(regulated_directions > 0, tariff_equivalent, NULL)
          - avg(tariff_equivalent) FILTER (regulated_directions = 0) OVER (PARTITION BY item_code, iso_a, iso_b)
          AS cost_change
FROM costs
