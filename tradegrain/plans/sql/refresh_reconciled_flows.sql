-- uses: reconciled_flows, latest_by_vintage
WITH revised AS (
    SELECT year, if(flow_code = 'X', reporter_iso, partner_iso) AS exporter_iso,
           if(flow_code = 'X', partner_iso, reporter_iso) AS importer_iso, cmd_code,
           max(primary_value) FILTER (flow_code = 'X') AS value_exp,
           max(primary_value) FILTER (flow_code = 'M') AS value_imp,
           coalesce(max(net_wgt) FILTER (flow_code = 'M'), max(net_wgt)) AS net_wgt
    FROM latest_by_vintage WHERE vintage = 9999 GROUP BY ALL
)
SELECT year, exporter_iso, importer_iso, cmd_code,
       CASE WHEN o.year IS NULL THEN 'insert' WHEN n.year IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       n.value_exp, n.value_imp, n.net_wgt, o.trade_value AS old_trade_value
FROM revised n FULL JOIN reconciled_flows o USING (year, exporter_iso, importer_iso, cmd_code)
WHERE n.value_exp IS DISTINCT FROM o.value_exp OR n.value_imp IS DISTINCT FROM o.value_imp
   OR n.net_wgt IS DISTINCT FROM o.net_wgt
