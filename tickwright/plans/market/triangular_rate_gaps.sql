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
), legs AS (
    SELECT * FROM closes JOIN instruments USING (symbol) WHERE base_asset <> quote_asset
)
SELECT venue, ab.symbol AS first_symbol, bc.symbol AS second_symbol, ac.symbol AS direct_symbol,
       interval_start, ab.price * bc.price AS implied_price, ac.price AS direct_price,
       implied_price / direct_price AS price_ratio
FROM legs ab
JOIN legs bc USING (venue, interval_start)
JOIN legs ac USING (venue, interval_start)
WHERE ab.quote_asset = bc.base_asset AND ab.base_asset = ac.base_asset
  AND bc.quote_asset = ac.quote_asset
