-- uses: all_panels
SELECT * FROM all_panels WHERE product_group <> 'regulated'
