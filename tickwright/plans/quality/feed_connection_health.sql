WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM feed_messages
), frames AS (
    SELECT *, coalesce(
        json_type(doc, '$.data') IN ('ARRAY', 'NULL')
        AND json_type(doc, '$.type') IN ('VARCHAR', 'NULL')
        AND NOT list_contains(list_transform(json_extract(doc, '$.data[*]'), lambda e:
            json_type(e) IN ('OBJECT', 'NULL')
            AND json_type(e, '$.c') IN ('ARRAY', 'NULL')
            AND list_has_all(['VARCHAR', 'NULL'], json_type(e, '$.c[*]'))
            AND json_type(e, '$.p') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
            AND json_type(e, '$.v') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
            AND json_type(e, '$.s') IN ('VARCHAR', 'NULL')
            AND json_type(e, '$.t') IN ('BIGINT', 'UBIGINT', 'NULL')
            AND try_cast(e ->> 't' AS HUGEINT) <= 9223372036854775807), false),
        false) AS accepted
    FROM documents
), linked AS (
    SELECT connection_id, message_id, accepted,
           CASE WHEN accepted THEN 'accepted'
                WHEN (doc ->> '$.type') IN ('ping', 'error') THEN doc ->> '$.type'
                ELSE 'bad' END AS kind,
           CASE WHEN accepted THEN json_array_length(doc, '$.data') END AS elements,
           payload = lag(payload) OVER arrival AS is_repeat,
           (epoch_us(received_at) - epoch_us(lag(received_at) OVER arrival)) // 1000 AS silence
    FROM frames
    WINDOW arrival AS (PARTITION BY connection_id ORDER BY received_at, message_id)
)
SELECT connection_id, count(message_id) AS frame_count,
       count(*) FILTER (accepted) AS accepted_frames,
       count(*) FILTER (kind = 'ping') AS ping_frames,
       count(*) FILTER (kind = 'error') AS error_frames,
       count(*) FILTER (kind = 'bad') AS bad_frames,
       coalesce(sum(elements), 0)::BIGINT AS trade_count,
       count(*) FILTER (accepted AND is_repeat) AS repeated_frames,
       max(silence) AS longest_silence_ms
FROM linked
FULL JOIN ticker_lists USING (connection_id)
GROUP BY ALL
