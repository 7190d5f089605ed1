WITH priced AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0
), closes AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS interval_start,
           last(price ORDER BY ts, uuid) AS price
    FROM priced
    GROUP BY ALL
), moves AS (
    SELECT symbol, interval_start::DATE AS trade_date,
           ln(price / lag(price) OVER (PARTITION BY symbol, trade_date ORDER BY interval_start)) AS r
    FROM closes
)
SELECT symbol, trade_date, count(*) AS return_count, sqrt(sum(r * r)) AS volatility,
       max(abs(r)) AS largest_move
FROM moves
WHERE r IS NOT NULL
GROUP BY ALL
