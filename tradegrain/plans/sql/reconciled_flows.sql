-- uses: latest_reports
WITH e AS (
    SELECT *, reporter_iso AS exporter_iso, partner_iso AS importer_iso FROM latest_reports
    WHERE flow_code = 'X'
),
i AS (SELECT *, partner_iso AS exporter_iso, reporter_iso AS importer_iso FROM latest_reports WHERE flow_code = 'M')
SELECT year, exporter_iso, importer_iso, cmd_code, e.primary_value AS value_exp, i.primary_value AS value_imp,
       coalesce(value_imp, value_exp) AS trade_value, coalesce(i.net_wgt, e.net_wgt) AS net_wgt,
       CASE WHEN value_imp IS NULL THEN 'exporter' WHEN value_exp IS NULL THEN 'importer' ELSE 'both' END AS reported_by
FROM e FULL JOIN i USING (year, exporter_iso, importer_iso, cmd_code)
