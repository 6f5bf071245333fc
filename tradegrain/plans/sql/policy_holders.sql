-- uses: regulated_subheadings
SELECT reporter_iso, reporter_desc,
       coalesce(due_diligence_policy, 'European Union Timber Regulation') AS due_diligence_policy
FROM countries
LEFT JOIN (SELECT DISTINCT country, due_diligence_policy FROM regulated_subheadings) ON country = reporter_desc
