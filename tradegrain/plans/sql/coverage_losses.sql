-- uses: policy_holders
SELECT * FROM (
    SELECT *,
           CASE WHEN level IS NULL OR level NOT IN ('4', '6') THEN 'unused_level'
                WHEN level = '4' AND NOT EXISTS (
                    FROM hs_classification h WHERE h.classification = p.classification AND h.parent_code = p.code
                ) THEN 'no_children'
                WHEN NOT EXISTS (FROM policy_holders h WHERE h.due_diligence_policy = p.due_diligence_policy)
                    THEN 'no_country' END AS reason
    FROM (SELECT *, count(*) AS copies FROM policy_codes GROUP BY ALL) p
) WHERE reason IS NOT NULL
