WITH sized AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price, volume, ingest_timestamp
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
)
SELECT symbol, date_trunc('minute', ts) AS minute_start,
       first(price ORDER BY ts, uuid) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY ts, uuid) AS close_price,
       sum(volume) AS volume, count(*) AS trade_count,
       timezone('UTC', max(ingest_timestamp))::DATE AS last_load
FROM sized
GROUP BY ALL
