-- uses: cleaning_verdicts
SELECT passes_period, passes_flow, passes_non_country, passes_self_trade, count(*) AS reports
FROM cleaning_verdicts GROUP BY ALL
