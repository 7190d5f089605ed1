WITH contents AS (
    SELECT ingest_timestamp, count(*) AS n, count(DISTINCT uuid) AS uuids
    FROM trades
    GROUP BY ingest_timestamp, trade_conditions, price, symbol, trade_timestamp, volume
)
SELECT ingest_timestamp, sum(n)::BIGINT AS stored_rows, sum(uuids)::BIGINT AS uuid_count,
       count(*) AS content_count
FROM contents
GROUP BY ALL
HAVING min(uuids) >= 2
