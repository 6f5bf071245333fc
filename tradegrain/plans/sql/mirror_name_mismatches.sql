-- uses: clean_trade
SELECT own.reporter_iso AS iso, own.reporter_desc AS own_name, other.partner_desc AS name_by_partner,
       count(*) AS mismatches, min(own.period) AS first_period, max(own.period) AS last_period
FROM clean_trade own
JOIN clean_trade other
    ON other.period = own.period AND other.cmd_code = own.cmd_code AND other.flow_code <> own.flow_code
    AND other.partner_iso = own.reporter_iso AND other.reporter_iso = own.partner_iso
WHERE own.reporter_desc <> other.partner_desc
GROUP BY ALL
