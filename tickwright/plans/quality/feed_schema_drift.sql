WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM feed_messages
), objects AS (
    SELECT message_id, received_at, 'envelope' AS found_in, doc FROM documents
    UNION ALL
    SELECT message_id, received_at, 'trade', unnest(json_extract(doc, '$.data[*]')) FROM documents
), fields AS (
    SELECT message_id, received_at, found_in, unnest(json_keys(doc)) AS field_name,
           unnest(json_type(doc, '$.*')) AS stored_as
    FROM objects
    WHERE json_type(doc) = 'OBJECT'
), kinds AS (
    SELECT *, CASE WHEN stored_as IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                   WHEN stored_as = 'VARCHAR' THEN 'string'
                   ELSE lower(stored_as) END AS json_kind
    FROM fields
), declarations (found_in, field_name, declared_kind) AS (
    VALUES ('envelope', 'data', 'array'), ('envelope', 'type', 'string'), ('trade', 'c', 'array'),
           ('trade', 'p', 'number'), ('trade', 's', 'string'), ('trade', 't', 'number'),
           ('trade', 'v', 'number')
)
SELECT found_in, field_name, json_kind, count(DISTINCT message_id) AS frame_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       declared_kind IS NOT NULL AND json_kind IN (declared_kind, 'null') AS declared
FROM kinds
LEFT JOIN declarations USING (found_in, field_name)
GROUP BY ALL
