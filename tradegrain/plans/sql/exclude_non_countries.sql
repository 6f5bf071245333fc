-- uses: keep_columns
SELECT * FROM keep_columns WHERE NOT regexp_matches(reporter_iso || ' ' || partner_iso, 'XX|_X|\p{Nd}')
