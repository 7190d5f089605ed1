WITH priced AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0
), closes AS (
    SELECT symbol, date_trunc('hour', ts) AS hour_start, last(price ORDER BY ts, uuid) AS price
    FROM priced
    GROUP BY ALL
), hourly AS (
    SELECT c.symbol, c.hour_start, ln(c.price / earlier.price) AS r
    FROM closes c
    JOIN closes earlier
      ON earlier.symbol = c.symbol AND earlier.hour_start = c.hour_start - INTERVAL 1 HOUR
), listed AS (
    SELECT symbol, asset_class, hour_start, r FROM hourly JOIN instruments USING (symbol)
), compared AS (
    SELECT own.symbol, asset_class, hour_start, own.r, avg(peer.r) AS peers
    FROM listed own
    JOIN listed peer USING (asset_class, hour_start)
    WHERE peer.symbol <> own.symbol
    GROUP BY ALL
)
SELECT symbol, asset_class, count(*) AS hour_count,
       CASE WHEN min(peers) < max(peers) THEN regr_slope(r, peers) END AS beta,
       CASE WHEN min(peers) < max(peers) AND min(r) < max(r) THEN corr(r, peers) END AS correlation
FROM compared
GROUP BY ALL
HAVING count(*) >= 8
