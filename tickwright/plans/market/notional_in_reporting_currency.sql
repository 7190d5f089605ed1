WITH priced AS (
    SELECT DISTINCT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price, volume
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0
), quoted AS (
    SELECT * FROM priced JOIN instruments USING (symbol) WHERE quote_asset IS NOT NULL
), offers AS (
    SELECT base_asset AS asset, ts, uuid, price AS rate FROM quoted WHERE quote_asset = 'DLR'
    UNION ALL
    SELECT quote_asset, ts, uuid, 1 / price FROM quoted WHERE base_asset = 'DLR'
), rates AS (
    SELECT asset, ts, last(rate ORDER BY uuid) AS rate FROM offers GROUP BY ALL
)
SELECT uuid, symbol, quote_asset,
       CASE WHEN quote_asset = 'DLR' THEN 1 WHEN r.ts >= t.ts - INTERVAL 24 HOUR THEN rate END
           AS dlr_rate,
       price * volume * dlr_rate AS dlr_notional
FROM quoted t
ASOF LEFT JOIN rates r ON r.asset = t.quote_asset AND t.ts >= r.ts
WHERE isfinite(volume) AND volume > 0
