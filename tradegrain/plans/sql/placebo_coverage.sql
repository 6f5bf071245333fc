-- uses: group_coverage
SELECT * EXCLUDE (product_group) FROM group_coverage WHERE product_group = 'vegetable'
