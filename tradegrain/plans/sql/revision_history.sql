-- uses: accepted_revisions
WITH releases AS (
    SELECT *, {'weight': net_wgt, 'value': primary_value, 'withdrawn': withdrawn} AS state FROM accepted_revisions
    QUALIFY row_number() OVER (PARTITION BY record, released_at ORDER BY revision_id DESC) = 1
),
versions AS (FROM releases QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY record ORDER BY released_at))
SELECT period, reporter_iso, flow_code, partner_iso, cmd_code, (row_number() OVER in_order)::INT AS version_number,
       revision_id, net_wgt, primary_value, withdrawn, released_at AS valid_from,
       lead(released_at) OVER in_order AS valid_to
FROM versions WINDOW in_order AS (PARTITION BY record ORDER BY released_at)
