-- uses: judged_responses, typed_response_records
SELECT * EXCLUDE (response_id, asked, type_code, freq_code, classification_search_code)
FROM typed_response_records
WHERE type_code = 'C' AND freq_code = 'A' AND classification_search_code = 'HS'
  AND list_contains(asked.periods, period) AND list_contains(asked.cmd_codes, cmd_code)
  AND list_contains(asked.flow_codes, flow_code)
  AND response_id IN (
      SELECT response_id FROM judged_responses WHERE usable
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY landed_at DESC, response_id DESC) = 1
  )
