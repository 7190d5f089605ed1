WITH sized AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price, volume
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
), repeated AS (
    SELECT *, unnest([5, 60, 1440]) AS bar_minutes FROM sized
)
SELECT symbol, bar_minutes, time_bucket(to_minutes(bar_minutes), ts) AS bar_start,
       first(price ORDER BY ts, uuid) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY ts, uuid) AS close_price,
       sum(volume) AS volume, sum(price * volume) / sum(volume) AS vwap, count(*) AS trade_count
FROM repeated
GROUP BY ALL
