WITH carried AS (
    SELECT symbol, unnest(list_distinct(trade_conditions)) AS code FROM trades
    UNION ALL
    SELECT symbol, NULL FROM trades WHERE coalesce(len(list_distinct(trade_conditions)), 0) = 0
)
SELECT code, meaning, count(*) AS trade_count, count(DISTINCT symbol) AS symbol_count
FROM carried
LEFT JOIN condition_codes USING (code)
GROUP BY ALL
