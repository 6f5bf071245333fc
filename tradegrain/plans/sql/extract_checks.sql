-- uses: all_coverage, all_extracts, product_groups
WITH requested AS (
    SELECT product_group, count(DISTINCT code) AS requested_products
    FROM (SELECT product_group FROM product_groups UNION ALL SELECT 'regulated')
    LEFT JOIN all_coverage USING (product_group)
    GROUP BY ALL
)
SELECT product_group, requested_products,
       29 - count(DISTINCT period) AS missing_periods,
       2 - count(DISTINCT flow_code) AS missing_flows,
       requested_products - count(DISTINCT cmd_code) AS missing_products,
       missing_periods + missing_flows + missing_products = 0 AS published,
       if(published, count(cmd_code), 0) AS stored_rows
FROM requested LEFT JOIN all_extracts USING (product_group)
GROUP BY product_group, requested_products
