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
), delivered AS (
    SELECT connection_id, symbol, count(*) AS trades, max(received_at) AS last_received
    FROM (SELECT connection_id, received_at, unnest(doc ->> '$.data[*].s') AS symbol
          FROM frames
          WHERE accepted)
    WHERE symbol IS NOT NULL
    GROUP BY ALL
), subscribed AS (
    SELECT DISTINCT connection_id, ticker AS symbol, is_listed
    FROM requested
    JOIN found USING (connection_id, ticker)
    WHERE is_listed
)
SELECT connection_id, symbol,
       CASE WHEN is_listed IS NULL THEN 'unsubscribed'
            WHEN trades IS NULL THEN 'silent'
            ELSE 'delivering' END AS status,
       coalesce(trades, 0) AS trade_count, last_received
FROM delivered
FULL JOIN subscribed USING (connection_id, symbol)
