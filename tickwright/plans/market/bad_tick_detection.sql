WITH priced AS (
    SELECT DISTINCT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, uuid) AS place FROM priced
), reaching AS (
    SELECT *, place + unnest([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]) AS other_place FROM numbered
)
SELECT t.uuid, t.symbol, t.ts AS trade_timestamp, t.price, median(n.price) AS median_price,
       count(*)::INT AS neighbour_count
FROM reaching t
JOIN numbered n ON n.symbol = t.symbol AND n.place = t.other_place
WHERE n.ts BETWEEN t.ts - INTERVAL 30 MINUTE AND t.ts + INTERVAL 30 MINUTE
GROUP BY t.uuid, t.symbol, t.ts, t.price
HAVING neighbour_count >= 3 AND abs(t.price / median_price - 1) > 0.03
