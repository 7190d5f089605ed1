WITH placed AS (
    SELECT DISTINCT uuid, symbol, trade_timestamp, price * volume AS notional
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
)
SELECT uuid, symbol, trade_timestamp, count(*) OVER span AS trade_count,
       avg(CASE WHEN isfinite(notional) THEN notional END) OVER span AS mean_notional
FROM placed
WINDOW span AS (PARTITION BY symbol ORDER BY epoch_us(trade_timestamp)
                RANGE BETWEEN 15000000 PRECEDING AND CURRENT ROW)
