WITH priced AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price, volume, trade_conditions
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0
), zoned AS MATERIALIZED (
    SELECT *
    FROM instruments
    WHERE time_zone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' OR name = 'UTC')
), judged AS (
    SELECT *, timezone(time_zone, timezone('UTC', ts)) AS wall_clock,
           NOT EXISTS (FROM condition_codes c
                       WHERE NOT c.sets_price AND list_contains(trade_conditions, code)) AS prices,
           NOT EXISTS (FROM condition_codes c
                       WHERE NOT c.adds_volume AND list_contains(trade_conditions, code)) AS adds
    FROM priced
    JOIN zoned USING (symbol)
)
SELECT symbol, wall_clock::DATE AS session_date,
       first(price ORDER BY ts, uuid) FILTER (prices) AS open_price,
       max(price) FILTER (prices) AS high_price, min(price) FILTER (prices) AS low_price,
       last(price ORDER BY ts, uuid) FILTER (prices) AS close_price,
       sum(if(adds AND isfinite(volume) AND volume > 0, volume, 0)) AS volume,
       count(*) AS trade_count
FROM judged
WHERE hour(wall_clock) * 60 + minute(wall_clock) BETWEEN open_minute AND close_minute - 1
GROUP BY ALL
