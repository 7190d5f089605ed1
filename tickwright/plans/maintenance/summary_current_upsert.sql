SELECT symbol, trade_timestamp, price_volume_multiply, uuid, ingest_timestamp,
       min(ingest_timestamp) OVER (PARTITION BY symbol, trade_timestamp) AS created_at
FROM summary_log
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_timestamp ORDER BY ingest_timestamp DESC, uuid DESC) = 1
