SELECT *, (http_status = 200 AND json_type(document) = 'OBJECT' AND json_type(document, '$.data') = 'ARRAY') IS TRUE
          AS usable
FROM (SELECT *, try_cast(body AS JSON) AS document FROM trade_responses)
