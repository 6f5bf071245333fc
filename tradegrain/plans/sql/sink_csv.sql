-- uses: clean_trade
SELECT * FROM clean_trade
