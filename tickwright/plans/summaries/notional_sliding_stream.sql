WITH placed AS (
    SELECT symbol, price * volume AS notional,
           time_bucket(INTERVAL 5 SECOND, timezone('UTC', trade_timestamp))
               - to_seconds(unnest([0, 5, 10])) AS window_start
    FROM trades
    WHERE trade_timestamp IS NOT NULL
)
SELECT symbol, window_start, count(*) AS trade_count,
       avg(notional) FILTER (isfinite(notional)) AS mean_notional
FROM placed
GROUP BY ALL
