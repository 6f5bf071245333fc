-- uses: keep_columns
SELECT * FROM keep_columns WHERE period <= '2023'
