-- uses: latest_reports, bloc_members
SELECT year, reporter_iso, flow_code, partner_iso, cmd_code, count(*) AS records, sum(primary_value) AS primary_value,
       sum(net_wgt) AS net_wgt, count(*) - count(net_wgt) AS records_without_wgt
FROM (
    SELECT * REPLACE (
        if(reporter_iso IN (FROM bloc_members), 'BLOC', reporter_iso) AS reporter_iso,
        if(partner_iso IN (FROM bloc_members), 'BLOC', partner_iso) AS partner_iso
    ) FROM latest_reports
)
WHERE NOT (reporter_iso = 'BLOC' AND partner_iso = 'BLOC') GROUP BY ALL
