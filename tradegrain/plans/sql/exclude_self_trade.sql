-- uses: keep_columns
SELECT * FROM keep_columns WHERE reporter_desc <> partner_desc
