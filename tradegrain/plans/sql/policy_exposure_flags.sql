-- uses: clean_trade
WITH members AS (SELECT group_name AS law, policy_year, unnest(country_names) AS name FROM country_groups),
dated AS (SELECT *, if(regexp_full_match(period, '[0-9]{4}'), try_cast(period AS INT), NULL) AS year FROM clean_trade),
exposed AS (
    SELECT *,
           (SELECT coalesce(list(law), []) FROM members WHERE name = reporter_desc AND year >= policy_year) AS own,
           (SELECT coalesce(list(law), []) FROM members WHERE name = partner_desc AND year >= policy_year) AS other
    FROM dated
)
SELECT * EXCLUDE (own, other),
       ('act_a' IN own)::INT AS reporter_act_a, ('act_a' IN other)::INT AS partner_act_a,
       ('act_b' IN own)::INT AS reporter_act_b, ('act_b' IN other)::INT AS partner_act_b,
       ('act_c' IN own)::INT AS reporter_act_c, ('act_c' IN other)::INT AS partner_act_c,
       ('act_d' IN own)::INT AS reporter_act_d, ('act_d' IN other)::INT AS partner_act_d,
       ('act_e' IN own)::INT AS reporter_act_e, ('act_e' IN other)::INT AS partner_act_e
FROM exposed
