-- uses: latest_reports
SELECT year, reporter_iso AS importer_iso, partner_iso AS exporter_iso, cmd_code, primary_value
FROM latest_reports WHERE flow_code = 'M'
