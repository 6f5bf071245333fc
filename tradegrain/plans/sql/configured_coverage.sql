-- uses: regulated_subheadings, placebo_subheadings, product_groups
WITH judged AS (
    SELECT *, len(country_names) = len(iso_codes)
              AND len(list_filter(country_names || iso_codes, lambda entry: entry IS NULL)) = 0 AS valid
    FROM country_groups
),
pairs AS (
    SELECT group_name AS configuration, unnest(country_names) AS reporter_desc, unnest(iso_codes) AS reporter_iso
    FROM judged WHERE valid
    UNION ALL SELECT '(countries)', reporter_desc, reporter_iso FROM countries
),
listed AS (
    SELECT 'regulated' AS data_set, * FROM regulated_subheadings
    UNION ALL
    SELECT 'placebo', s.* EXCLUDE (chapter)
    FROM placebo_subheadings s JOIN product_groups ON list_contains(chapters, chapter) AND product_group = 'vegetable'
),
holders AS (
    SELECT configuration, p.data_set, reporter_iso, reporter_desc,
           coalesce(due_diligence_policy, 'European Union Timber Regulation') AS due_diligence_policy
    FROM (SELECT *, unnest(['regulated', 'placebo']) AS data_set FROM pairs) p
    LEFT JOIN (SELECT DISTINCT data_set, country, due_diligence_policy FROM listed) own
        ON own.data_set = p.data_set AND country = reporter_desc
)
SELECT configuration, 'ok' AS status, data_set, reporter_iso, reporter_desc, due_diligence_policy, year_signature,
       year_implementation, classification, code, parent_code
FROM listed JOIN holders USING (data_set, due_diligence_policy)
UNION ALL BY NAME
SELECT group_name AS configuration, 'rejected' AS status FROM judged WHERE NOT valid
