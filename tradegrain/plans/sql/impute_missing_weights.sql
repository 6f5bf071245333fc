-- uses: latest_reports, unit_values
WITH yearly AS (
    SELECT cmd_code, year, list_sort(list(unit_value))[1 + count(*) // 2] AS price
    FROM unit_values GROUP BY ALL HAVING count(*) >= 5
),
overall AS (SELECT cmd_code, list_sort(list(unit_value))[1 + count(*) // 2] AS price FROM unit_values GROUP BY ALL)
SELECT year, reporter_iso, flow_code, partner_iso, cmd_code, primary_value,
       coalesce(net_wgt, primary_value / yearly.price, primary_value / overall.price) AS filled_wgt,
       CASE WHEN net_wgt IS NOT NULL THEN 'reported' WHEN yearly.price IS NOT NULL THEN 'product_year'
            WHEN overall.price IS NOT NULL THEN 'product' ELSE 'none' END AS basis
FROM latest_reports LEFT JOIN yearly USING (cmd_code, year) LEFT JOIN overall USING (cmd_code)
