-- uses: treatment_panel, placebo_panel, mirror_flows
WITH panels AS (
    SELECT 'treatment_panel' AS target, COLUMNS(*)::VARCHAR FROM treatment_panel
    UNION ALL SELECT 'placebo_panel', COLUMNS(*)::VARCHAR FROM placebo_panel
),
mirrors AS (SELECT 'mirror_flows' AS target, COLUMNS(*)::VARCHAR FROM mirror_flows),
fields AS (
    FROM panels UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE (target))))
    UNION ALL FROM mirrors UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(* EXCLUDE (target))))
),
typed AS (
    SELECT *, if(regexp_matches(column_name, 'wgt|value|policy'), try_cast(field AS DOUBLE), NULL) AS number,
           if(number IS NULL, field, NULL) AS text
    FROM fields
),
summary AS (
    SELECT target, column_name, count(field) AS n, count(*) - count(field) AS null_count, avg(number) AS mean,
           list(number ORDER BY number) FILTER (number IS NOT NULL) AS ordered, min(text) AS min_text,
           max(text) AS max_text
    FROM typed GROUP BY ALL
)
SELECT target, column_name, n AS value_count, null_count, mean,
       if(n > 1, pow(list_sum(list_transform(ordered, lambda x: (x - mean) * (x - mean))) / (n - 1), 0.5), NULL) AS std,
       ordered[1] AS min_number,
       ordered[1 + floor((n - 1) * 0.25 + 0.5)::BIGINT] AS q25,
       ordered[1 + floor((n - 1) * 0.50 + 0.5)::BIGINT] AS q50,
       ordered[1 + floor((n - 1) * 0.75 + 0.5)::BIGINT] AS q75,
       ordered[-1] AS max_number, min_text, max_text
FROM summary
