WITH sized AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price, volume
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
), ranged AS (
    SELECT *, ts::DATE AS trade_date, min(price) OVER whole_day AS low,
           max(price) OVER whole_day AS high, sum(volume) OVER whole_day AS day_volume
    FROM sized
    WINDOW whole_day AS (PARTITION BY symbol, ts::DATE)
), binned AS (
    SELECT *, if(high = low, 0, least(floor((price - low) / (high - low) * 20), 19))::INT
               AS price_bin
    FROM ranged
)
SELECT symbol, trade_date, price_bin, low + price_bin * (high - low) / 20 AS bin_low,
       count(*) AS trade_count, sum(volume) AS volume, sum(volume / day_volume) AS volume_share
FROM binned
GROUP BY ALL
