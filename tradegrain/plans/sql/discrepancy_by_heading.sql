-- uses: mirror_flows
WITH sides AS (
    SELECT *, coalesce(primary_value_exp, 0) AS e, coalesce(primary_value_imp, 0) AS i,
           coalesce(net_wgt_exp, 0) AS we, coalesce(net_wgt_imp, 0) AS wi,
           isfinite(e + i) AND e + i <> 0 AS valued, isfinite(we + wi) AND we + wi <> 0 AS weighed
    FROM mirror_flows
)
SELECT exporter_iso, left(cmd_code, 4) AS heading, period, count(*) AS flow_rows,
       count(primary_value_exp + primary_value_imp) AS two_sided_rows,
       round(avg((e - i) / (e + i)) FILTER (valued), 9) AS value_index,
       round(avg((we - wi) / (we + wi)) FILTER (weighed), 9) AS weight_index,
       round(sum(e - i) FILTER (valued) / nullif(sum(e + i) FILTER (valued), 0), 9) AS pooled_index
FROM sides GROUP BY ALL
