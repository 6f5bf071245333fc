-- uses: clean_trade
SELECT period, reporter_iso, flow_code, partner_iso, cmd_code, count(*) AS versions,
       count(DISTINCT (reporter_desc, partner_desc)) AS name_pairs,
       min(primary_value) AS min_value, max(primary_value) AS max_value, min(net_wgt) AS min_wgt,
       max(net_wgt) AS max_wgt
FROM clean_trade WHERE cmd_code IS NOT NULL GROUP BY ALL HAVING count(*) > 1
