WITH timed AS (
    SELECT symbol, timezone('UTC', trade_timestamp) AS ts,
           dense_rank() OVER (
               ORDER BY time_bucket(INTERVAL 10 SECOND, timezone('UTC', ingest_timestamp)))
               AS batch_no
    FROM trades
    WHERE trade_timestamp IS NOT NULL
), marked AS (
    SELECT *, max(ts) OVER (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
               AS newest
    FROM timed
), judged AS (
    SELECT allowance_seconds, count(ts) AS n,
           count(*) FILTER (ts <= newest - to_seconds(allowance_seconds)) AS late
    FROM unnest([0, 5, 15, 60, 300, 3600]) AS allowances (allowance_seconds)
    LEFT JOIN marked ON true
    GROUP BY allowance_seconds, symbol, ts
)
SELECT allowance_seconds, sum(n)::BIGINT AS trade_count, sum(late)::BIGINT AS late_trades,
       count(*) FILTER (late > 0 AND late = n) AS lost_groups,
       count(*) FILTER (late > 0 AND late < n) AS damaged_groups
FROM judged
GROUP BY ALL
