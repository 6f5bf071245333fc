-- uses: regulated_subheadings, policy_holders
SELECT reporter_iso, reporter_desc, due_diligence_policy, year_signature, year_implementation,
       classification, code, parent_code
FROM regulated_subheadings JOIN policy_holders USING (due_diligence_policy)
