-- uses: all_panels
SELECT * EXCLUDE (product_group) FROM all_panels WHERE product_group = 'vegetable'
