-- uses: placebo_subheadings, product_groups
WITH listed AS (SELECT * FROM placebo_subheadings JOIN product_groups ON list_contains(chapters, chapter)),
holders AS (
    SELECT g.product_group, reporter_iso, reporter_desc,
           coalesce(due_diligence_policy, 'European Union Timber Regulation') AS due_diligence_policy
    FROM (SELECT *, unnest((SELECT list(product_group) FROM product_groups)) AS product_group FROM countries) g
    LEFT JOIN (SELECT DISTINCT product_group, country, due_diligence_policy FROM listed) own
        ON own.product_group = g.product_group AND country = reporter_desc
)
SELECT product_group, reporter_iso, reporter_desc, due_diligence_policy, year_signature, year_implementation,
       classification, code, parent_code
FROM listed JOIN holders USING (product_group, due_diligence_policy)
