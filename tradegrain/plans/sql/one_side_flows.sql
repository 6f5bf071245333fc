-- uses: clean_trade
SELECT period, reporter_iso AS exporter_iso, reporter_desc AS exporter_desc, partner_iso AS importer_iso,
       partner_desc AS importer_desc, cmd_code, net_wgt AS net_wgt_exp, primary_value AS primary_value_exp
FROM clean_trade WHERE flow_code = 'X'
