WITH priced AS (
    SELECT DISTINCT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0
), instants AS (
    SELECT symbol, ts, last(price ORDER BY uuid) AS price FROM priced GROUP BY ALL
)
SELECT t.uuid, t.symbol, t.ts AS trade_timestamp, t.price, earlier.price AS price_before,
       a.price AS price_1s, b.price AS price_15s, c.price AS price_60s
FROM priced t
ASOF LEFT JOIN instants earlier ON t.symbol = earlier.symbol AND t.ts > earlier.ts
ASOF LEFT JOIN instants a ON t.symbol = a.symbol AND t.ts + INTERVAL 1 SECOND >= a.ts
ASOF LEFT JOIN instants b ON t.symbol = b.symbol AND t.ts + INTERVAL 15 SECOND >= b.ts
ASOF LEFT JOIN instants c ON t.symbol = c.symbol AND t.ts + INTERVAL 60 SECOND >= c.ts
