WITH start AS (
    SELECT max(timezone('UTC', ingest_timestamp))::DATE + INTERVAL 12 HOUR AS noon FROM summary_log
), marked AS (
    SELECT *, coalesce(
        timezone('UTC', ingest_timestamp) < noon
        AND timezone('UTC', trade_timestamp)::DATE + INTERVAL '1 day 15 seconds' <= noon,
        false) AS compacted
    FROM summary_log, start
)
SELECT symbol, trade_timestamp, price_volume_multiply, uuid, ingest_timestamp
FROM marked
QUALIFY NOT compacted OR row_number() OVER (
    PARTITION BY compacted, symbol, trade_timestamp ORDER BY ingest_timestamp DESC, uuid DESC) = 1
