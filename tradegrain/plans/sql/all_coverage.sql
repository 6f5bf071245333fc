-- uses: policy_coverage, group_coverage
SELECT 'regulated' AS product_group, * FROM policy_coverage UNION ALL SELECT * FROM group_coverage
