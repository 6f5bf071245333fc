-- uses: build_all_targets
SELECT * FROM build_all_targets WHERE target LIKE '%coverage' OR target LIKE '%ingest'
