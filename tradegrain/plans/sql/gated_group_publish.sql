-- uses: extract_checks
SELECT * FROM extract_checks WHERE product_group <> 'regulated'
