WITH linked AS (
    SELECT partition_id, record_offset, record_offset - lag(record_offset) OVER log AS step,
           appended_at < lag(appended_at) OVER log AS is_reversal,
           payload IS NOT NULL AND row_number() OVER deliveries > 1 AS is_redelivery
    FROM topic_records
    WINDOW log AS (PARTITION BY partition_id ORDER BY record_offset),
           deliveries AS (PARTITION BY payload ORDER BY appended_at, partition_id, record_offset)
)
SELECT partition_id, count(*) AS record_count, min(record_offset) AS first_offset,
       max(record_offset) AS last_offset, count(*) FILTER (step > 1) AS hole_count,
       coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (is_reversal) AS time_reversals,
       count(*) FILTER (is_redelivery) AS redelivered
FROM linked
GROUP BY ALL
