SELECT symbol, trade_timestamp,
       last(s.price_volume_multiply ORDER BY s.ingest_timestamp, s.uuid) AS price_volume_multiply,
       last(s.uuid ORDER BY s.ingest_timestamp, s.uuid) AS uuid,
       max(s.ingest_timestamp) AS ingest_timestamp,
       first(s.price_volume_multiply ORDER BY s.ingest_timestamp, s.uuid) AS first_mean,
       count(DISTINCT s.ingest_timestamp) AS revision_count
FROM summary_log s
GROUP BY symbol, trade_timestamp
