-- uses: keep_columns
SELECT * FROM keep_columns WHERE starts_with(cmd_code, '4403')
