WITH sized AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price, volume
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
), marked AS (
    SELECT *, if(ts <= lag(ts) OVER (PARTITION BY symbol ORDER BY ts) + INTERVAL 15 SECOND, 0, 1)
               AS opens
    FROM sized
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY symbol ORDER BY ts) AS burst_no FROM marked
)
SELECT symbol, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS trade_count,
       sum(price * volume) AS notional
FROM numbered
GROUP BY symbol, burst_no
