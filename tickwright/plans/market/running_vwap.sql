WITH sized AS (
    SELECT DISTINCT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price, volume
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
)
SELECT uuid, symbol, ts AS trade_timestamp, price, sum(volume) OVER so_far AS day_volume,
       sum(price * volume) OVER so_far / sum(volume) OVER so_far AS vwap
FROM sized
WINDOW so_far AS (PARTITION BY symbol, ts::DATE ORDER BY ts)
