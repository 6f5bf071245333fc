-- uses: response_records
WITH objects AS (SELECT response_id, record FROM response_records WHERE json_type(record) = 'OBJECT'),
fields AS (
    SELECT response_id, lower(replace(regexp_replace(name, '([a-z])([A-Z])', '\1_\2', 'g'), ' ', '_')) AS name,
           bool_or(kind <> 'NULL') AS filled
    FROM (SELECT response_id, unnest(json_keys(record)) AS name, unnest(json_type(record, '$.*')) AS kind FROM objects)
    GROUP BY 1, 2
),
required AS (
    SELECT *, unnest(['period', 'reporter_iso', 'reporter_desc', 'flow_code', 'partner_iso', 'partner_desc', 'cmd_code',
                      'net_wgt', 'primary_value']) AS name
    FROM (SELECT response_id, count(*) AS records FROM objects GROUP BY ALL)
)
SELECT response_id, records,
       coalesce(list(name ORDER BY name) FILTER (filled IS NULL), []) AS absent_columns,
       coalesce(list(name ORDER BY name) FILTER (NOT filled), []) AS null_columns,
       len(absent_columns) = 0 AS accepted, if(accepted, records, 0) AS stored_records
FROM required LEFT JOIN fields USING (response_id, name) GROUP BY response_id, records
