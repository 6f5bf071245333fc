-- uses: requested_periods
WITH filings AS (
    SELECT try_cast(period AS INT) AS year, reporter_iso, min(landed_at) AS filed_at FROM trade_reports
    WHERE period IN (FROM requested_periods) AND flow_code IN ('M', 'X') AND reporter_iso IS NOT NULL GROUP BY ALL
),
years AS (
    SELECT f.year, count(*) AS reporters, count(earlier.year) AS returning_reporters,
           list(f.filed_at ORDER BY f.filed_at) FILTER (earlier.year IS NOT NULL) AS returns
    FROM filings f LEFT JOIN filings earlier ON earlier.reporter_iso = f.reporter_iso AND earlier.year = f.year - 1
    GROUP BY ALL
)
SELECT y.year, y.reporters, coalesce(earlier.reporters, 0) AS expected_reporters, y.returning_reporters,
       y.returns[(4 * earlier.reporters + 4) // 5] AS ready_at
FROM years y LEFT JOIN years earlier ON earlier.year = y.year - 1
