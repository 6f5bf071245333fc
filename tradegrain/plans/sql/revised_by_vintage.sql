-- uses: accepted_revisions
-- The vintage 9999 stands for everything that has landed.
WITH reports AS (
    FROM (
        SELECT *, [period, reporter_iso, flow_code, partner_iso, cmd_code] AS record,
               unnest([2015, 2020, 2025, 9999]) AS vintage
        FROM trade_reports
    ) WHERE epoch_us(landed_at) < epoch_us(make_date(vintage, 1, 1))
),
newest AS (
    FROM (SELECT *, unnest([2015, 2020, 2025, 9999]) AS vintage FROM accepted_revisions)
    WHERE epoch_us(landed_at) < epoch_us(make_date(vintage, 1, 1))
    QUALIFY row_number() OVER (PARTITION BY vintage, record ORDER BY released_at DESC, revision_id DESC) = 1
),
effective AS (
    FROM newest n ANTI JOIN reports r ON r.vintage = n.vintage AND r.record = n.record AND r.released_at > n.released_at
)
SELECT vintage, period, reporter_iso, reporter_desc, flow_code, partner_iso, partner_desc, cmd_code, net_wgt,
       primary_value, released_at, revision_id
FROM (FROM reports ANTI JOIN effective USING (vintage, record) UNION ALL BY NAME FROM effective WHERE NOT withdrawn)
