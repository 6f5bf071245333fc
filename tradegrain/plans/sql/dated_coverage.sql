-- uses: policy_coverage, placebo_coverage
SELECT *, if(regexp_full_match(year_implementation, '[0-9]{4}'), try_cast(year_implementation AS INT), NULL)
    AS listed_year
FROM (SELECT 'regulated' AS data_set, * FROM policy_coverage UNION ALL SELECT 'placebo', * FROM placebo_coverage)
