SELECT uuid, CASE
    WHEN trade_conditions IS NULL AND price IS NULL AND symbol IS NULL
         AND trade_timestamp IS NULL AND volume IS NULL THEN 'null_trade'
    WHEN symbol IS NULL THEN 'no_symbol'
    WHEN symbol NOT IN (SELECT symbol FROM instruments) THEN 'unlisted_symbol'
    WHEN trade_timestamp IS NULL THEN 'no_time'
    WHEN trade_timestamp > ingest_timestamp + INTERVAL 15 SECOND
         OR trade_timestamp < ingest_timestamp - INTERVAL 168 HOUR THEN 'bad_time'
    WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'bad_price'
    WHEN volume IS NULL OR NOT isfinite(volume) OR volume < 0 THEN 'bad_volume'
    ELSE 'ok' END AS verdict
FROM trades
