-- uses: typed_response_records
SELECT * EXCLUDE (response_id, asked) FROM typed_response_records
