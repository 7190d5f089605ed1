WITH priced AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0
), days AS (
    SELECT symbol, asset_class, ts::DATE AS trade_date,
           first(price ORDER BY ts, uuid) AS open_price,
           last(price ORDER BY ts, uuid) AS close_price,
           close_price / open_price - 1 AS price_change
    FROM priced
    JOIN instruments USING (symbol)
    GROUP BY symbol, asset_class, trade_date
)
SELECT trade_date, asset_class, if(price_change > 0, 'up', 'down') AS direction,
       (row_number() OVER (PARTITION BY trade_date, asset_class, direction
                           ORDER BY abs(price_change) DESC, symbol))::INT AS place,
       symbol, open_price, close_price, price_change
FROM days
WHERE price_change <> 0
QUALIFY place <= 5
