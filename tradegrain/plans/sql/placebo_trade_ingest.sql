-- uses: all_extracts, extract_checks
SELECT * EXCLUDE (product_group) FROM all_extracts
WHERE product_group = 'vegetable' AND (SELECT published FROM extract_checks c WHERE c.product_group = 'vegetable')
