-- uses: response_records
SELECT response_id, request_id, asked,
       record ->> 'typeCode' AS type_code, record ->> 'freqCode' AS freq_code,
       record ->> 'classificationSearchCode' AS classification_search_code, record ->> 'period' AS period,
       record ->> 'reporterISO' AS reporter_iso, record ->> 'reporterDesc' AS reporter_desc,
       record ->> 'flowCode' AS flow_code, record ->> 'partnerISO' AS partner_iso,
       record ->> 'partnerDesc' AS partner_desc, record ->> 'cmdCode' AS cmd_code,
       if(json_type(record, '$.netWgt') <> 'VARCHAR', try_cast(record ->> 'netWgt' AS DOUBLE), NULL) AS net_wgt,
       if(json_type(record, '$.primaryValue') <> 'VARCHAR', try_cast(record ->> 'primaryValue' AS DOUBLE), NULL)
           AS primary_value
FROM response_records
