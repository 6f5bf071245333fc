-- uses: mirror_flows
SELECT *, (coalesce(primary_value_exp, 0) - coalesce(primary_value_imp, 0))
          / (coalesce(primary_value_exp, 0) + coalesce(primary_value_imp, 0)) AS gap
FROM mirror_flows
