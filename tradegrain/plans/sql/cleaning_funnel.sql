-- uses: cleaning_verdicts
WITH judged AS (
    SELECT CASE WHEN passes_period IS NOT TRUE THEN 'period'
                WHEN passes_flow IS NOT TRUE THEN 'flow'
                WHEN passes_non_country IS NOT TRUE THEN 'non_country'
                WHEN passes_self_trade IS NOT TRUE THEN 'self_trade'
                WHEN row_number() OVER copies > 1 THEN 'duplicate'
                ELSE 'kept' END AS outcome
    FROM cleaning_verdicts
    WINDOW copies AS (
        PARTITION BY period, reporter_iso, reporter_desc, flow_code, partner_iso, partner_desc, cmd_code, net_wgt,
        primary_value
    )
)
SELECT outcome, count(judged.outcome) AS row_count
FROM (SELECT unnest(['period', 'flow', 'non_country', 'self_trade', 'duplicate', 'kept']) AS outcome)
LEFT JOIN judged USING (outcome)
GROUP BY ALL
