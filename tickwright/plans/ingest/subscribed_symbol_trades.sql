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
)
SELECT uuid, symbol, trade_timestamp, price, volume
FROM trades
WHERE symbol IN (SELECT ticker FROM requested) AND symbol IN (SELECT symbol FROM instruments)
