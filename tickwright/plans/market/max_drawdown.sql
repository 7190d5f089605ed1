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
), falls AS (
    SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY minute_start) AS peak,
           1 - close_price / peak AS depth
    FROM bars
), worst AS (
    SELECT DISTINCT ON (symbol) symbol, depth, peak, minute_start AS trough
    FROM falls
    ORDER BY symbol, depth DESC, minute_start
)
SELECT symbol, depth AS max_drawdown,
       min(minute_start) FILTER (depth > 0 AND close_price = peak) AS peak_minute,
       min(trough) FILTER (depth > 0) AS trough_minute,
       min(minute_start) FILTER (depth > 0 AND minute_start > trough AND close_price >= peak)
           AS recovery_minute
FROM worst
JOIN bars USING (symbol)
GROUP BY ALL
