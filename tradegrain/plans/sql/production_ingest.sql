-- uses: production_extract, production_check
SELECT * FROM production_extract WHERE (SELECT passes FROM production_check)
