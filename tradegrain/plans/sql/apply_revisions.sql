-- uses: revised_by_vintage
SELECT * EXCLUDE (vintage) FROM revised_by_vintage WHERE vintage = 9999
