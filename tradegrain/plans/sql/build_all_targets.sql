-- uses: extract_checks, production_check, placebo_coverage, treatment_panel, placebo_panel, discrepancy_index
WITH regulated AS (SELECT * FROM extract_checks WHERE product_group = 'regulated'),
placebo AS (SELECT * FROM extract_checks WHERE product_group = 'vegetable'),
targets(target, written, row_count) AS (
    SELECT 'policy_coverage', true, count(*) FROM policy_coverage
    UNION ALL SELECT 'placebo_coverage', true, count(*) FROM placebo_coverage
    UNION ALL SELECT 'production_ingest', passes, (SELECT count(*) FROM production_extract) FROM production_check
    UNION ALL SELECT 'trade_ingest', published, stored_rows FROM regulated
    UNION ALL SELECT 'treatment_panel', published, (SELECT count(*) FROM treatment_panel) FROM regulated
    UNION ALL SELECT 'mirror_flows', published, (SELECT count(*) FROM mirror_flows) FROM regulated
    UNION ALL SELECT 'discrepancy_index', published, (SELECT count(*) FROM discrepancy_index) FROM regulated
    UNION ALL SELECT 'placebo_trade_ingest', published, stored_rows FROM placebo
    UNION ALL SELECT 'placebo_panel', published, (SELECT count(*) FROM placebo_panel) FROM placebo
)
SELECT target, written, if(written, row_count, NULL) AS row_count FROM targets
