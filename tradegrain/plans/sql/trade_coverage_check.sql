-- uses: policy_coverage, placebo_subheadings, requested_periods
WITH held AS (
    SELECT coalesce(due_diligence_policy, 'European Union Timber Regulation')
    FROM countries LEFT JOIN placebo_subheadings ON country = reporter_desc
),
requested(dimension, dimension_value) AS (
    SELECT 'period', period FROM requested_periods
    UNION SELECT 'flow_code', unnest(['M', 'X'])
    UNION SELECT 'cmd_code', code FROM policy_coverage WHERE code IS NOT NULL
    UNION SELECT 'cmd_code', code FROM placebo_subheadings WHERE due_diligence_policy IN (FROM held)
),
observed AS (
    SELECT dimension, coalesce(value, '(null)') AS dimension_value, count(*) AS n
    FROM (SELECT unnest(['period', 'flow_code', 'cmd_code']) AS dimension,
        unnest([period, flow_code, cmd_code]) AS value
          FROM trade_reports)
    GROUP BY ALL
)
SELECT dimension, dimension_value,
       CASE WHEN n IS NULL THEN 'missing' WHEN requested.dimension IS NULL THEN 'unexpected' ELSE 'ok' END AS status,
       coalesce(n, 0) AS row_count
FROM requested FULL JOIN observed USING (dimension, dimension_value)
