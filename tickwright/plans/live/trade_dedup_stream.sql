SELECT trade_conditions, price, symbol, trade_timestamp, volume, uuid, ingest_timestamp
FROM (SELECT DISTINCT * FROM trades)
WINDOW copies AS (PARTITION BY trade_conditions, price, symbol, trade_timestamp, volume
                  ORDER BY ingest_timestamp, uuid)
QUALIFY coalesce(ingest_timestamp > lag(ingest_timestamp) OVER copies + INTERVAL 10 MINUTE, true)
