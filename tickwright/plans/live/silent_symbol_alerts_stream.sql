WITH signs AS (
    SELECT DISTINCT symbol, ingest_timestamp AS last_seen FROM trades WHERE symbol IS NOT NULL
), linked AS (
    SELECT *, last_seen + INTERVAL 30 MINUTE AS alert_at,
           lead(last_seen) OVER (PARTITION BY symbol ORDER BY last_seen) AS resumed_at
    FROM signs
)
SELECT * FROM linked WHERE coalesce(resumed_at, (SELECT max(ingest_timestamp) FROM trades)) > alert_at
