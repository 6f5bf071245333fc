-- uses: reconciled_flows
SELECT year, left(cmd_code, 4) AS heading, exporter_iso, importer_iso, sum(trade_value) AS value
FROM reconciled_flows GROUP BY ALL
