-- uses: leaf_items
SELECT * FROM leaf_items
WHERE domain_code = 'FO'
  AND element_code IN (SELECT code FROM forestry_codes WHERE domain_code = 'FO' AND dimension = 'element')
