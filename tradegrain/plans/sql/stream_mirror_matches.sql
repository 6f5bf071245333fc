-- uses: passing_reports
WITH arrivals AS (
    SELECT DISTINCT period, reporter_iso, reporter_desc, flow_code, partner_iso, partner_desc, cmd_code, net_wgt,
           primary_value, landed_at
    FROM passing_reports
)
SELECT e.period, e.reporter_iso AS exporter_iso, e.reporter_desc AS exporter_desc, e.partner_iso AS importer_iso,
       e.partner_desc AS importer_desc, e.cmd_code, e.net_wgt AS net_wgt_exp, e.primary_value AS primary_value_exp,
       i.net_wgt AS net_wgt_imp, i.primary_value AS primary_value_imp,
       e.landed_at AS landed_at_exp, i.landed_at AS landed_at_imp
FROM arrivals e
JOIN arrivals i
    ON i.period = e.period AND i.cmd_code = e.cmd_code AND i.reporter_iso = e.partner_iso
        AND i.partner_iso = e.reporter_iso
    AND i.reporter_desc = e.partner_desc AND i.partner_desc = e.reporter_desc
WHERE e.flow_code = 'X' AND i.flow_code = 'M'
    AND abs(epoch_us(e.landed_at) - epoch_us(i.landed_at)) <= 365 * 86400000000
