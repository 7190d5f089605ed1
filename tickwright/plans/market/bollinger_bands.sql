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
)
SELECT symbol, minute_start, close_price, avg(close_price) OVER recent AS middle_band,
       middle_band + 2 * stddev_pop(close_price) OVER recent AS upper_band,
       middle_band - 2 * stddev_pop(close_price) OVER recent AS lower_band
FROM bars
WINDOW recent AS (PARTITION BY symbol ORDER BY minute_start ROWS 19 PRECEDING)
QUALIFY bar_no >= 20
