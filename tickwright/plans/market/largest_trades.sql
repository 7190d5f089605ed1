WITH sized AS (
    SELECT DISTINCT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price, volume
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
)
SELECT symbol, ts::DATE AS trade_date,
       (row_number() OVER (PARTITION BY symbol, trade_date
                           ORDER BY price * volume DESC, ts, uuid))::INT AS place,
       uuid, ts AS trade_timestamp, price * volume AS notional,
       notional / sum(price * volume) OVER (PARTITION BY symbol, trade_date) AS day_share
FROM sized
QUALIFY place <= 10
