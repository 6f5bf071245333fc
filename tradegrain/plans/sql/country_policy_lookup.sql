-- uses: policy_holders
SELECT * FROM policy_holders
