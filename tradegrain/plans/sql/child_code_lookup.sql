SELECT classification, code, parent_code, level FROM hs_classification
WHERE parent_code IN (SELECT code FROM policy_codes WHERE level = '4')
