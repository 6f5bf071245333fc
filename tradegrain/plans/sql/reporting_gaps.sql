-- uses: latest_reports
WITH silent AS (
    SELECT partner_iso AS iso, year, count(*) AS records, sum(primary_value) AS value
    FROM latest_reports named
    ANTI JOIN latest_reports filed ON filed.reporter_iso = named.partner_iso AND filed.year = named.year
    GROUP BY ALL
)
SELECT iso, min(year) AS first_year, max(year) AS last_year, sum(records)::BIGINT AS partner_records,
       sum(value) AS partner_value, iso IN (SELECT reporter_iso FROM latest_reports) AS ever_reports
FROM (SELECT *, year - row_number() OVER (PARTITION BY iso ORDER BY year) AS run FROM silent)
GROUP BY iso, run
