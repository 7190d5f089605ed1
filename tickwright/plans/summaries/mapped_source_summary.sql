WITH parsed AS (
    SELECT *, CASE WHEN json_valid(props) THEN json_extract(props, '$.k') END AS k FROM events
)
SELECT event_type AS symbol, time_bucket(INTERVAL 1 MILLISECOND, ts) AS trade_timestamp,
       avg(value * CASE WHEN json_type(k) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN k::DOUBLE END)
           AS price_volume_multiply,
       count(*) AS trade_count
FROM parsed
GROUP BY ALL
