WITH sized AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price, volume
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
), ticks AS (
    SELECT *, row_number() OVER tape AS place, nullif(sign(price - lag(price) OVER tape), 0) AS tick
    FROM sized
    WINDOW tape AS (PARTITION BY symbol ORDER BY ts, uuid)
), sided AS (
    SELECT *, last_value(tick IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY place) AS side
    FROM ticks
)
SELECT symbol, date_trunc('hour', ts) AS hour_start, count(*) FILTER (side > 0) AS buy_trades,
       count(*) FILTER (side < 0) AS sell_trades, sum(if(side > 0, volume, 0)) AS buy_volume,
       sum(if(side < 0, volume, 0)) AS sell_volume,
       sum(if(side IS NULL, volume, 0)) AS unsided_volume
FROM sided
GROUP BY ALL
