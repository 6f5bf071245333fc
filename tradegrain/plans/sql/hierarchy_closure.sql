WITH RECURSIVE links AS (
    SELECT DISTINCT classification, code, parent_code FROM hs_classification
    WHERE parent_code <> code
),
walks AS (
    SELECT classification, code, parent_code AS ancestor_code, [code, parent_code] AS visited FROM links
    UNION ALL
    SELECT w.classification, w.code, l.parent_code, list_append(visited, l.parent_code)
    FROM walks w JOIN links l ON l.classification = w.classification AND l.code = w.ancestor_code
    WHERE NOT list_contains(visited, l.parent_code)
)
SELECT classification, code, ancestor_code, (min(len(visited)) - 1)::INT AS distance,
       EXISTS (FROM hs_classification h WHERE h.classification = walks.classification AND h.code = ancestor_code)
           AS ancestor_known
FROM walks GROUP BY classification, code, ancestor_code
