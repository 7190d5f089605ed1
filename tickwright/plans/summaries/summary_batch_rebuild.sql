SELECT symbol, trade_timestamp, avg(price * volume) AS price_volume_multiply,
       count(*) AS trade_count
FROM trades
GROUP BY ALL
