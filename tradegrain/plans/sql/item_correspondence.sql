SELECT *, 1 / count(*) OVER (PARTITION BY cmd_code) AS item_share
FROM (
    SELECT DISTINCT code AS cmd_code, item_code, hs_prefix
    FROM hs_classification JOIN item_bridge ON starts_with(code, hs_prefix)
    WHERE level = '6' QUALIFY rank() OVER (PARTITION BY code ORDER BY length(hs_prefix) DESC) = 1
)
