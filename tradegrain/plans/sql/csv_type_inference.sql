-- uses: placebo_panel
WITH fields AS (
    UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM placebo_panel) ON COLUMNS(*)
        INTO NAME column_name VALUE field
)
SELECT column_name,
       CASE WHEN bool_and(regexp_full_match(field, '-?[0-9]+')) FILTER (field <> '') THEN 'integer'
            WHEN bool_and(regexp_full_match(field,
                '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')) FILTER (field <> '')
                THEN 'float'
            ELSE 'text' END AS inferred_kind,
       count(*) FILTER (field = '') AS null_count,
       if(inferred_kind = 'integer', count(*) FILTER (field <> try_cast(field AS HUGEINT)::VARCHAR), 0) AS altered_count
FROM fields GROUP BY column_name
