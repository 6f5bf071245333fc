SELECT * FROM forestry_stats s
SEMI JOIN (FROM forestry_codes WHERE dimension = 'item' AND NOT contains(code, '>')) listed
    ON listed.domain_code = s.domain_code AND listed.code = s.item_code
