-- uses: dated_coverage
SELECT due_diligence_policy, list_sort(list_distinct(list(code))) AS product_codes,
       count(DISTINCT code)::INT AS product_count, list_sort(list(DISTINCT reporter_iso)) AS reporter_isos,
       min(listed_year) AS first_year
FROM dated_coverage WHERE data_set = 'regulated' GROUP BY ALL
