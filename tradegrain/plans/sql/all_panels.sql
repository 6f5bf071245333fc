-- uses: cleaned_extracts, panel_measures, all_coverage
WITH cutoffs AS (
    SELECT product_group, measure, ordered[1 + floor((n - 1) * 0.05::DOUBLE + 0.5)::BIGINT] AS cutoff
    FROM panel_measures
)
SELECT r.* EXCLUDE (net_wgt, primary_value), parents.parent_code, net_wgt, primary_value,
       (law.code IS NOT NULL)::INT AS policy
FROM cleaned_extracts r
LEFT JOIN cutoffs w ON w.product_group = r.product_group AND w.measure = 'net_wgt'
LEFT JOIN cutoffs v ON v.product_group = r.product_group AND v.measure = 'primary_value'
JOIN (SELECT DISTINCT product_group, code, parent_code FROM all_coverage) parents
    ON parents.product_group = r.product_group AND parents.code = cmd_code
LEFT JOIN all_coverage law
    ON law.product_group = r.product_group AND law.reporter_iso = r.reporter_iso
    AND law.year_implementation = period AND law.code = cmd_code
WHERE flow_code = 'M' AND (net_wgt IS NULL OR net_wgt > w.cutoff)
    AND (primary_value IS NULL OR primary_value > v.cutoff)
