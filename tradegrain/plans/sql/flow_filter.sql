-- uses: keep_columns
SELECT * FROM keep_columns WHERE flow_code IN ('M', 'X')
