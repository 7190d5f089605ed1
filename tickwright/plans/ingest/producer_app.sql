WITH lists AS (
    SELECT connection_id, regexp_extract_all(tickers, $$['"]([^'"]*)['"]$$, 1) AS items
    FROM ticker_lists
    WHERE regexp_full_match(
        regexp_replace(tickers, $$'[^'"\\\r\n]*'|"[^'"\\\r\n]*"$$, '""', 'g'),
        ' *\[ *(""( *, *"")* *,? *)?\] *')
), requested AS (
    SELECT connection_id, unnest(items) AS ticker FROM lists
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
), checked AS (
    SELECT DISTINCT connection_id, ticker, coalesce(is_listed, false) AS subscribed
    FROM requested
    LEFT JOIN found USING (connection_id, ticker)
), tickers AS (
    SELECT connection_id, count_if(subscribed) AS subscribed, count_if(NOT subscribed) AS refused
    FROM checked
    GROUP BY ALL
), sent AS (
    SELECT connection_id, count(DISTINCT message_id) AS records, count(*) AS trades
    FROM (SELECT connection_id, message_id, unnest(doc ->> '$.data[*].s') AS ticker
          FROM frames
          WHERE accepted)
    JOIN checked USING (connection_id, ticker)
    WHERE subscribed
    GROUP BY ALL
)
SELECT connection_id, connection_id IN (SELECT connection_id FROM lists) AS started,
       coalesce(subscribed, 0)::BIGINT AS subscribed_tickers,
       coalesce(refused, 0)::BIGINT AS refused_tickers,
       coalesce(records, 0) AS record_count, coalesce(trades, 0) AS trade_count
FROM ticker_lists
LEFT JOIN tickers USING (connection_id)
LEFT JOIN sent USING (connection_id)
