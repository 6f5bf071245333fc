SELECT p.* REPLACE (h.code AS code, h.parent_code AS parent_code, h.level AS level), p.parent_code AS chapter
FROM placebo_codes p JOIN hs_classification h ON h.classification = p.classification AND h.parent_code = p.code
WHERE p.level = '4'
