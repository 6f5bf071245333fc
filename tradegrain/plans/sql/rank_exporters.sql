-- uses: mean_by_exporter
SELECT *, false AS is_undefined,
       row_number() OVER (ORDER BY round(discrepancies_index, 12) DESC, exporter_iso)::INT AS place
FROM mean_by_exporter
