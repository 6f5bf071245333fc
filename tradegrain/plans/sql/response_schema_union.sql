-- uses: response_records
SELECT field_name,
       lower(replace(regexp_replace(field_name, '([a-z])([A-Z])', '\1_\2', 'g'), ' ', '_')) AS column_name,
       CASE WHEN count(kind) = 0 THEN 'null'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'long'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            ELSE 'string' END AS common_type,
       count(kind) AS filled_records
FROM (
    SELECT unnest(json_keys(record)) AS field_name, nullif(unnest(json_type(record, '$.*')), 'NULL') AS kind
    FROM response_records WHERE json_type(record) = 'OBJECT'
)
GROUP BY field_name
