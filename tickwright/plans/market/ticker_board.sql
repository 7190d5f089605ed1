WITH priced AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0
), clock AS (
    SELECT epoch_us(max(ingest_timestamp)) AS now FROM trades
), aged AS (
    SELECT *, now - epoch_us(ts) AS age, age < 86400000000 AS recent FROM priced, clock
)
SELECT i.symbol, asset_class, last(price ORDER BY ts, uuid) AS last_price, max(ts) AS last_trade_at,
       last(price ORDER BY ts, uuid) FILTER (NOT recent) AS previous_price,
       last_price / previous_price - 1 AS price_change, max(price) FILTER (recent) AS high_price,
       min(price) FILTER (recent) AS low_price, count(*) FILTER (recent) AS trade_count
FROM instruments i
LEFT JOIN aged ON aged.symbol = i.symbol AND age >= 0
GROUP BY i.symbol, asset_class
