WITH latencies AS (
    SELECT date_trunc('hour', timezone('UTC', ingest_timestamp)) AS hour_start,
           epoch_ms(time_bucket(INTERVAL 1 MILLISECOND, timezone('UTC', ingest_timestamp)))
               - epoch_ms(time_bucket(INTERVAL 1 MILLISECOND, timezone('UTC', trade_timestamp)))
               AS ms
    FROM trades
    WHERE trade_timestamp IS NOT NULL
)
SELECT hour_start, count(*) AS trade_count,
       list(ms ORDER BY ms)[(count(*) * 50 + 99) // 100] AS p50_ms,
       list(ms ORDER BY ms)[(count(*) * 95 + 99) // 100] AS p95_ms,
       list(ms ORDER BY ms)[(count(*) * 99 + 99) // 100] AS p99_ms,
       max(ms) AS max_ms, count(*) FILTER (ms > 15000) AS slow_trades,
       count(*) FILTER (ms < 0) AS early_trades
FROM latencies
GROUP BY hour_start
