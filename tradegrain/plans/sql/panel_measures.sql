-- uses: cleaned_extracts
SELECT product_group, measure, list(value ORDER BY value) AS ordered, count(*) AS n
FROM (UNPIVOT (SELECT * FROM cleaned_extracts WHERE flow_code = 'M') ON net_wgt, primary_value
    INTO NAME measure VALUE value)
GROUP BY ALL
