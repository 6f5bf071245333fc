WITH numbers AS (
    UNPIVOT (SELECT net_wgt, primary_value FROM trade_reports) ON COLUMNS(*)
    INTO NAME measure VALUE number
),
chosen AS (
    SELECT measure, list_sort(list(number))[1 + floor((count(*) - 1) * 0.05::DOUBLE + 0.5)::BIGINT] AS value
    FROM numbers GROUP BY ALL
)
SELECT measure, 0.05::DOUBLE AS quantile, value, count(*) AS value_count,
       count(*) FILTER (number <= value) AS at_or_below
FROM numbers JOIN chosen USING (measure) GROUP BY measure, value
