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
), elements AS (
    SELECT message_id, connection_id, unnest(json_extract(doc, '$.data[*]')) AS e,
           generate_subscripts(json_extract(doc, '$.data[*]'), 1) AS place
    FROM frames
    WHERE accepted
), fed AS MATERIALIZED (
    SELECT message_id, connection_id, place, (e -> 'c')::VARCHAR[] AS trade_conditions,
           (e ->> 'p')::DOUBLE AS price, e ->> 's' AS symbol, (e ->> 'v')::DOUBLE AS volume,
           CASE WHEN (e ->> 't')::BIGINT BETWEEN -62135596800000 AND 253402300799999
                THEN epoch_ms((e ->> 't')::BIGINT) END AS trade_timestamp
    FROM elements
)
SELECT symbol, date_trunc('minute', trade_timestamp) AS minute_start,
       first(price ORDER BY trade_timestamp, message_id, place) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_timestamp, message_id, place) AS close_price,
       sum(volume) AS volume, count(*) AS trade_count
FROM fed
WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
  AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
GROUP BY ALL
