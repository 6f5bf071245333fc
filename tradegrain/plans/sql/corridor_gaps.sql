-- uses: reconciled_flows
SELECT year,
       row_number() OVER (PARTITION BY year ORDER BY round(undeclared_value, 3) DESC, exporter_iso, importer_iso)::INT
           AS place,
       * EXCLUDE (year)
FROM (
    SELECT year, exporter_iso, importer_iso, count(*) AS products, sum(value_exp) AS value_exp,
           sum(value_imp) AS value_imp, sum(greatest(value_imp - value_exp, 0)) AS undeclared_value
    FROM reconciled_flows WHERE reported_by = 'both' AND starts_with(cmd_code, '4403') GROUP BY ALL
)
WHERE undeclared_value > 0 QUALIFY place <= 20
