-- uses: keep_columns
SELECT DISTINCT * FROM keep_columns
