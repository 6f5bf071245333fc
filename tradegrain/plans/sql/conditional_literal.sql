-- uses: clean_trade
SELECT *, if(flow_code = 'X', reporter_iso, partner_iso) AS exporter_iso,
       if(flow_code = 'X', partner_iso, reporter_iso) AS importer_iso
FROM clean_trade
