WITH sized AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price, volume
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
), totals AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, venue, quote_asset, symbol,
           count(*) AS n, sum(price * volume) AS notional
    FROM sized
    LEFT JOIN instruments USING (symbol)
    GROUP BY ALL
)
SELECT window_start, venue, quote_asset, sum(n)::BIGINT AS trade_count,
       sum(notional) FILTER (quote_asset IS NOT NULL) AS turnover,
       first(symbol ORDER BY n DESC, symbol) AS busiest_symbol
FROM totals
GROUP BY ALL
