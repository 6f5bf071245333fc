-- uses: country_pairs
SELECT *, if(report_rows > 0, 'confirmed', 'unseen') AS status
FROM (
    SELECT *, (SELECT count(*) FROM trade_reports WHERE reporter_desc = country_name AND reporter_iso = iso)
        AS report_rows
    FROM country_pairs
)
UNION ALL
SELECT group_name, 0, NULL, NULL, NULL, 'rejected' FROM country_groups WHERE len(country_names) <> len(iso_codes)
