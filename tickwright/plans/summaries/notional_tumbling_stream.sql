SELECT symbol, time_bucket(INTERVAL 15 SECOND, timezone('UTC', trade_timestamp)) AS window_start,
       count(*) AS trade_count,
       avg(price * volume) FILTER (isfinite(price * volume)) AS mean_notional
FROM trades
WHERE trade_timestamp IS NOT NULL
GROUP BY ALL
