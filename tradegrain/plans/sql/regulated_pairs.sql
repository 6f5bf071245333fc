-- uses: reconciled_flows, policy_coverage
SELECT year, importer_iso, exporter_iso, sum(trade_value) AS trade_value
FROM reconciled_flows WHERE cmd_code IN (SELECT code FROM policy_coverage) GROUP BY ALL
