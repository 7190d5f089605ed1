WITH priced AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0
), closes AS (
    SELECT base_asset, quote_asset, venue, date_trunc('minute', ts) AS minute_start,
           last(price ORDER BY ts, uuid) AS price
    FROM priced
    JOIN instruments USING (symbol)
    WHERE base_asset IS NOT NULL AND quote_asset IS NOT NULL
    GROUP BY ALL
)
SELECT base_asset, quote_asset, minute_start, count(*)::INT AS venue_count, min(price) AS low_price,
       first(venue ORDER BY price, venue) AS low_venue, max(price) AS high_price,
       first(venue ORDER BY price DESC, venue) AS high_venue,
       (max(price) / min(price) - 1) * 10000 AS spread_bps
FROM closes
GROUP BY ALL
HAVING count(*) >= 2
