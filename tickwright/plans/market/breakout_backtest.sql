WITH usable AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price, volume
    FROM trades
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
      AND epoch_us(ingest_timestamp) - epoch_us(trade_timestamp) BETWEEN -15000000 AND 604800000000
), bars AS (
    SELECT symbol, date_trunc('minute', ts) AS minute, first(price ORDER BY ts, uuid) AS open,
           last(price ORDER BY ts, uuid) AS close
    FROM usable
    GROUP BY ALL
), signals AS (
    SELECT symbol, lead(minute) OVER w AS fill_minute, lead(open) OVER w AS fill_price,
           CASE WHEN row_number() OVER w > 20
                 AND close > max(close) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
                THEN 'buy'
                WHEN close < min(close) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
                THEN 'sell' END AS side
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY minute)
), trips AS (
    -- Of the buy signals that one sale ends, only the first finds the position flat.
    SELECT b.symbol, min(b.fill_minute) AS entry_minute,
           arg_min(b.fill_price, b.fill_minute) AS entry_price,
           s.fill_minute AS exit_minute, s.fill_price AS exit_price
    FROM (FROM signals WHERE side = 'buy' AND fill_minute IS NOT NULL) b
    ASOF LEFT JOIN (FROM signals WHERE side = 'sell' AND fill_minute IS NOT NULL) s
      ON b.symbol = s.symbol AND b.fill_minute < s.fill_minute
    GROUP BY ALL
)
SELECT *, exit_price / entry_price * 0.999 AS growth,
       CASE WHEN exit_price IS NOT NULL
            THEN product(growth) OVER (PARTITION BY symbol ORDER BY entry_minute) END AS equity
FROM trips
