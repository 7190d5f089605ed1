WITH priced AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0
), bars AS (
    SELECT symbol, date_trunc('minute', ts) AS minute_start,
           last(price ORDER BY ts, uuid) AS close_price, count(*) AS trade_count,
           row_number() OVER (PARTITION BY symbol ORDER BY minute_start) AS bar_no
    FROM priced
    GROUP BY symbol, minute_start
), offered AS (
    SELECT *, max(minute_start) OVER (PARTITION BY symbol) AS final_minute,
           unnest(range(16))::INT AS age
    FROM bars
)
SELECT symbol, o.minute_start + to_minutes(age) AS minute_start,
       arg_min(close_price, age) AS close_price, min(age) AS age_minutes,
       max(if(age = 0, trade_count, 0)) AS trade_count
FROM offered o
WHERE o.minute_start + to_minutes(age) <= final_minute
GROUP BY 1, 2
