-- uses: trade_extract, extract_checks
SELECT * FROM trade_extract WHERE (SELECT published FROM extract_checks WHERE product_group = 'regulated')
