-- uses: trade_extract
SELECT row_number() OVER (
           ORDER BY period, reporter_iso NULLS FIRST, partner_iso NULLS FIRST, cmd_code, primary_value NULLS FIRST,
                    flow_code, net_wgt NULLS FIRST, reporter_desc NULLS FIRST, partner_desc NULLS FIRST
       )::INT AS place,
       period, reporter_iso, reporter_desc, flow_code, partner_iso, partner_desc, cmd_code, net_wgt, primary_value,
       count(*) OVER () AS total_rows
FROM trade_extract QUALIFY place <= 5
