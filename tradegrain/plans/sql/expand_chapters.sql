WITH headings AS (
    SELECT p.* REPLACE (h.code AS code, h.parent_code AS parent_code, h.level AS level)
    FROM policy_codes p JOIN hs_classification h ON h.classification = p.classification AND h.parent_code = p.code
    WHERE p.level = '2'
)
SELECT * FROM headings
UNION ALL
SELECT p.* REPLACE (h.code AS code, h.parent_code AS parent_code, h.level AS level)
FROM headings p JOIN hs_classification h ON h.classification = p.classification AND h.parent_code = p.code
WHERE p.level = '4'
