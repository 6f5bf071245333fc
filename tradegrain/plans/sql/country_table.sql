-- uses: country_pairs
SELECT *, 'ok' AS status FROM country_pairs
UNION ALL
SELECT group_name, 0, NULL, NULL, 'rejected' FROM country_groups WHERE len(country_names) <> len(iso_codes)
