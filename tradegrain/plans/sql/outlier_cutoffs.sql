-- uses: panel_measures
WITH data_sets(data_set, product_group) AS (VALUES ('regulated', 'regulated'), ('placebo', 'vegetable')),
wanted AS (
    SELECT *, unnest([1, 5, 10, 25]) AS percentile
    FROM (SELECT *, unnest(['net_wgt', 'primary_value']) AS measure FROM data_sets)
),
cut AS (
    SELECT *, ordered[1 + floor((n - 1) * (percentile / 100) + 0.5)::BIGINT] AS cutoff
    FROM wanted LEFT JOIN panel_measures USING (product_group, measure)
)
SELECT data_set, measure, percentile, coalesce(n, 0) AS value_count, cutoff,
       coalesce(len(list_filter(ordered, lambda value: value <= cutoff)), 0) AS removed_count
FROM cut
