WITH RECURSIVE priced AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price
    FROM trades
    WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
      AND isfinite(price) AND price > 0
), pairs AS (
    SELECT ts::DATE AS trade_date, symbol, base_asset, quote_asset,
           last(price ORDER BY ts, uuid) AS price
    FROM priced
    JOIN instruments USING (symbol)
    WHERE base_asset <> quote_asset
    GROUP BY ALL
), links AS (
    SELECT trade_date, symbol, base_asset AS asset, quote_asset AS nearer, price AS factor
    FROM pairs
    UNION ALL
    SELECT trade_date, symbol, quote_asset, base_asset, 1 / price FROM pairs
), routes (trade_date, asset, hops, via_symbol, dlr_value) USING KEY (trade_date, asset) AS (
    SELECT DISTINCT trade_date, asset, 0, NULL::VARCHAR, 1::DOUBLE FROM links WHERE asset = 'DLR'
    UNION ALL
    SELECT l.trade_date, l.asset, min(r.hops) + 1, min(l.symbol),
           arg_min(r.dlr_value * l.factor, l.symbol)
    FROM routes r
    JOIN links l ON l.trade_date = r.trade_date AND l.nearer = r.asset
    ANTI JOIN recurring.routes known ON known.trade_date = l.trade_date AND known.asset = l.asset
    GROUP BY l.trade_date, l.asset
)
SELECT * FROM (SELECT DISTINCT trade_date, asset FROM links) LEFT JOIN routes USING (trade_date, asset)
