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
)
SELECT connection_id, list_position, ticker, coalesce(is_listed, false) AS subscribed,
       CASE WHEN is_listed THEN '{"type":"subscribe","symbol":"' || ticker || '"}' END AS request
FROM requested
LEFT JOIN found USING (connection_id, ticker)
