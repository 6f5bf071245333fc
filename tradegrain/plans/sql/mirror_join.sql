-- uses: clean_trade, one_side_flows
SELECT *
FROM one_side_flows
FULL JOIN (
    SELECT period, partner_iso AS exporter_iso, partner_desc AS exporter_desc, reporter_iso AS importer_iso,
           reporter_desc AS importer_desc, cmd_code, net_wgt AS net_wgt_imp, primary_value AS primary_value_imp
    FROM clean_trade WHERE flow_code = 'M'
) USING (period, exporter_iso, exporter_desc, importer_iso, importer_desc, cmd_code)
