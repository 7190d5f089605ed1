SELECT symbol, trade_timestamp, avg(price * volume) AS price_volume_multiply
FROM trades
WHERE epoch_us(trade_timestamp)
      <= (SELECT epoch_us(max(trade_timestamp)) // 1000 * 1000 - 15000000 FROM trades)
GROUP BY ALL
