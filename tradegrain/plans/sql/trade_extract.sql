-- uses: all_extracts
SELECT * EXCLUDE (product_group) FROM all_extracts WHERE product_group = 'regulated'
