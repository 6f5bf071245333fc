SELECT * FROM trade_reports UNION ALL BY NAME SELECT * FROM trade_revisions
