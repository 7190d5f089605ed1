WITH sized AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price, volume
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
), listed AS (
    SELECT *, ts::DATE AS trade_date
    FROM sized
    JOIN instruments USING (symbol)
    WHERE quote_asset IS NOT NULL
), nodes AS (
    SELECT (4 - bit_count(grouping(trade_date, venue, symbol)))::INT AS depth, quote_asset,
           trade_date, venue, symbol, count(*) AS trade_count, sum(price * volume) AS turnover
    FROM listed
    GROUP BY quote_asset, ROLLUP (trade_date, venue, symbol)
)
SELECT child.*, child.turnover / parent.turnover AS parent_share
FROM nodes child
LEFT JOIN nodes parent
       ON parent.depth = child.depth - 1 AND parent.quote_asset = child.quote_asset
      AND coalesce(parent.trade_date = child.trade_date, true)
      AND coalesce(parent.venue = child.venue, true)
