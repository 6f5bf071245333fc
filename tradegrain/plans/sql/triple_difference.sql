-- uses: panel_in_force
WITH compared AS (
    SELECT *, ln(primary_value) AS y,
           unnest((SELECT list_distinct(list(start_year)) FROM panel_in_force WHERE data_set = 'regulated')) AS s
    FROM panel_in_force
),
differences AS (
    SELECT s, data_set, count(*) FILTER (start_year = s) AS treated,
           avg(y) FILTER (start_year = s AND year >= s) - avg(y) FILTER (start_year = s AND year < s)
           - avg(y) FILTER (start_year IS NULL AND year >= s) + avg(y) FILTER (start_year IS NULL AND year < s)
               AS effect
    FROM compared GROUP BY s, data_set
)
SELECT s AS start_year, r.treated AS treated_rows, r.effect AS regulated_effect, p.effect AS placebo_effect,
       r.effect - p.effect AS net_effect
FROM (FROM differences WHERE data_set = 'regulated') r
LEFT JOIN (FROM differences WHERE data_set = 'placebo') p USING (s)
