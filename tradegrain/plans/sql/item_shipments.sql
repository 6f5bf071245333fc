-- uses: reconciled_flows, item_correspondence
SELECT year, item_code, exporter_iso, importer_iso, net_wgt * item_share AS kg
FROM reconciled_flows JOIN item_correspondence USING (cmd_code)
