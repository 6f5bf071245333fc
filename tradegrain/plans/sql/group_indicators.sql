-- uses: clean_trade, bloc_members, risky_origins
SELECT *,
       (reporter_iso IN (FROM bloc_members))::INT AS reporter_bloc,
       (partner_iso IN (FROM bloc_members))::INT AS partner_bloc,
       (reporter_iso IN (FROM risky_origins))::INT AS reporter_risky,
       (partner_iso IN (FROM risky_origins))::INT AS partner_risky
FROM clean_trade
