-- uses: clean_trade
WITH imports AS (FROM clean_trade WHERE flow_code = 'M'),
cutoffs AS (
    SELECT list_sort(list(net_wgt))[1 + floor((count(net_wgt) - 1) * 0.05::DOUBLE + 0.5)::BIGINT] AS weight,
           list_sort(list(primary_value))[1 + floor((count(primary_value) - 1) * 0.05::DOUBLE + 0.5)::BIGINT] AS value
    FROM imports
)
SELECT * FROM imports
WHERE (net_wgt IS NULL OR net_wgt > (SELECT weight FROM cutoffs))
  AND (primary_value IS NULL OR primary_value > (SELECT value FROM cutoffs))
