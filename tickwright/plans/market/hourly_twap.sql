WITH priced AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0
), spells AS (
    SELECT symbol, price, ts AS since,
           lead(ts, 1, 'infinity') OVER (PARTITION BY symbol ORDER BY ts, uuid) AS till
    FROM priced
), hours AS (
    SELECT DISTINCT symbol, date_trunc('hour', ts) AS hour_start FROM priced
), weighed AS (
    SELECT symbol, hour_start, price,
           date_diff('microsecond', greatest(since, hour_start),
                     least(till, hour_start + INTERVAL 1 HOUR)) AS duration
    FROM hours
    JOIN spells USING (symbol)
    WHERE since < hour_start + INTERVAL 1 HOUR AND till > hour_start
)
SELECT symbol, hour_start, sum(price * duration) / sum(duration) AS twap,
       sum(duration) / 1e6 AS covered_seconds
FROM weighed
GROUP BY ALL
