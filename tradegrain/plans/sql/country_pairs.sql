SELECT group_name, generate_subscripts(iso_codes, 1)::INT AS place, unnest(country_names) AS country_name,
       unnest(iso_codes) AS iso
FROM country_groups WHERE len(country_names) = len(iso_codes)
