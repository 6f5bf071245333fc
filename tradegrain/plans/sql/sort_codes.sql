-- uses: regulated_subheadings
SELECT * FROM regulated_subheadings
ORDER BY year_signature NULLS FIRST, year_implementation NULLS FIRST, code NULLS FIRST
