-- uses: policy_coverage
SELECT * FROM policy_coverage
