-- uses: unit_values
SELECT year, reporter_iso, flow_code, partner_iso, cmd_code, unit_value, median_unit_value, peers,
       if(unit_value > median_unit_value, 'high', 'low') AS direction
FROM unit_values
JOIN (
    SELECT year, flow_code, cmd_code, count(*) AS peers,
           list_sort(list(unit_value))[1 + count(*) // 2] AS median_unit_value
    FROM unit_values GROUP BY ALL
) USING (year, flow_code, cmd_code)
WHERE peers >= 5 AND (unit_value > median_unit_value * 10 OR unit_value < median_unit_value / 10)
