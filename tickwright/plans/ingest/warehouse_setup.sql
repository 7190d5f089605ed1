SELECT 'detail' AS table_name, unnest(range(1, 8))::INT AS column_position,
       unnest(['trade_conditions', 'price', 'symbol', 'trade_timestamp', 'volume', 'uuid',
               'ingest_timestamp']) AS column_name,
       unnest(['array<string>', 'double', 'string', 'timestamp', 'double', 'string', 'timestamp'])
           AS data_type,
       count(*) AS row_count,
       count(*) - unnest([count(trade_conditions), count(price), count(symbol),
                          count(trade_timestamp), count(volume), count(uuid),
                          count(ingest_timestamp)]) AS null_count
FROM trades
UNION ALL
SELECT 'summary', unnest(range(1, 6))::INT,
       unnest(['symbol', 'trade_timestamp', 'price_volume_multiply', 'uuid', 'ingest_timestamp']),
       unnest(['string', 'timestamp', 'double', 'string', 'timestamp']),
       count(*),
       count(*) - unnest([count(symbol), count(trade_timestamp), count(price_volume_multiply),
                          count(uuid), count(ingest_timestamp)])
FROM summary_log
