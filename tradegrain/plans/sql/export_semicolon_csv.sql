SELECT * FROM trade_reports
