-- uses: production_extract
SELECT count(*) = 0 AS passes
FROM forestry_codes ANTI JOIN production_extract ON item_code = code
WHERE forestry_codes.domain_code = 'FO' AND dimension = 'item' AND NOT contains(code, '>')
