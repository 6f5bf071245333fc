-- uses: accepted_revisions
SELECT * EXCLUDE (revision_id, withdrawn, landed_at, record), revision_id
FROM accepted_revisions
QUALIFY row_number() OVER (PARTITION BY record ORDER BY released_at DESC, revision_id DESC) = 1 AND NOT withdrawn
