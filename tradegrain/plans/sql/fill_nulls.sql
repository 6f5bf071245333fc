-- uses: mirror_flows
SELECT * REPLACE (
    coalesce(primary_value_exp, 0) AS primary_value_exp,
    coalesce(primary_value_imp, 0) AS primary_value_imp
)
FROM mirror_flows
