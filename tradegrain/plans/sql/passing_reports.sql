-- uses: cleaning_verdicts
SELECT * FROM cleaning_verdicts WHERE passes_period AND passes_flow AND passes_non_country AND passes_self_trade
