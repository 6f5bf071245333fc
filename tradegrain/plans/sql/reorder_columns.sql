SELECT period, reporter_iso, reporter_desc, flow_code, partner_iso, partner_desc, cmd_code, classification_code,
       net_wgt, primary_value
FROM trade_reports
