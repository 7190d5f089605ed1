WITH lists AS (
    SELECT connection_id, opened_at, regexp_extract_all(tickers, $$['"]([^'"]*)['"]$$, 1) AS items
    FROM ticker_lists
    WHERE regexp_full_match(
        regexp_replace(tickers, $$'[^'"\\\r\n]*'|"[^'"\\\r\n]*"$$, '""', 'g'),
        ' *\[ *(""( *, *"")* *,? *)?\] *')
), requested AS (
    SELECT connection_id, opened_at, unnest(items) AS ticker,
           generate_subscripts(items, 1)::INT AS list_position
    FROM lists
), found AS (
    SELECT connection_id, ticker,
           list_contains(list_transform(results, lambda r: r.symbol), ticker) AS is_listed
    FROM symbol_lookups
    QUALIFY row_number() OVER (
        PARTITION BY connection_id, ticker ORDER BY looked_up_at DESC, lookup_id DESC) = 1
), documents AS (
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
), subscribed AS (
    SELECT DISTINCT connection_id, ticker AS symbol
    FROM requested
    JOIN found USING (connection_id, ticker)
    WHERE is_listed
)
SELECT symbol, trade_timestamp, count(*) AS detail_rows,
       avg(price * volume) AS price_volume_multiply
FROM fed
JOIN subscribed USING (connection_id, symbol)
GROUP BY ALL
