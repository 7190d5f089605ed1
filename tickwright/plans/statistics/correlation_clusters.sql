WITH RECURSIVE priced AS (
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
), pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hour_count,
           CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END
               AS correlation
    FROM hourly a
    JOIN hourly b ON a.hour_start = b.hour_start AND a.symbol < b.symbol
    GROUP BY ALL
), links AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS neighbour
    FROM pairs
    WHERE hour_count >= 12 AND correlation >= 0.7
), reach (symbol, member) AS (
    SELECT DISTINCT symbol, symbol FROM hourly
    UNION
    SELECT reach.symbol, neighbour FROM reach JOIN links ON links.symbol = member
)
SELECT symbol, min(member) AS cluster_symbol, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS link_count
FROM reach
GROUP BY symbol
