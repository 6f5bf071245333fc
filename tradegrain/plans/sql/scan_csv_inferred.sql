-- uses: latest_reports
SELECT * REPLACE (
    year::BIGINT AS year, try_cast(cmd_code AS BIGINT) AS cmd_code,
    nullif(reporter_iso, '') AS reporter_iso, nullif(partner_iso, '') AS partner_iso
)
FROM latest_reports
