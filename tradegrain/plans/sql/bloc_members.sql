SELECT iso FROM (SELECT unnest(iso_codes) AS iso FROM country_groups WHERE group_name = 'bloc') WHERE iso IS NOT NULL
