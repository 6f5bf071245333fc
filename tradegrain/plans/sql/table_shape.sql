-- uses: clean_trade
SELECT count(*) AS row_count, 9 AS column_count FROM clean_trade
