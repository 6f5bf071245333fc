SELECT timezone('UTC', date_trunc('week', timezone('UTC', released_at))::TIMESTAMP) AS window_start, reporter_iso,
       count(*) AS records, count(*) FILTER (epoch_us(landed_at) - epoch_us(released_at) > 168 * 3600000000)
           AS late_records,
       max(landed_at) AS last_landed_at
FROM trade_reports WHERE released_at IS NOT NULL AND reporter_iso IS NOT NULL GROUP BY ALL
