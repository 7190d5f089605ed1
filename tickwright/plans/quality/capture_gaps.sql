WITH times AS (
    SELECT 'trade' AS clock_name, trade_timestamp AS ts FROM trades WHERE ts IS NOT NULL
    UNION
    SELECT 'ingest', ingest_timestamp FROM trades
), steps AS (
    SELECT clock_name, lag(ts) OVER (PARTITION BY clock_name ORDER BY ts) AS gap_start,
           ts AS gap_end
    FROM times
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM steps
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 300000000
