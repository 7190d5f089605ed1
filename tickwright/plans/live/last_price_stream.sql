SELECT symbol, uuid, trade_timestamp, price, volume,
       count(*) OVER (PARTITION BY symbol) AS trade_count
FROM trades
WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL AND isfinite(price) AND price > 0
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_timestamp DESC, uuid DESC) = 1
