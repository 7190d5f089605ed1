WITH loads AS (
    SELECT timezone('UTC', ingest_timestamp)::DATE AS load_date, count(*) AS loaded_rows
    FROM trades
    GROUP BY ALL
), held AS (
    SELECT load_date, loaded_rows, symbol, timezone('UTC', trade_timestamp) AS ts,
           coalesce(ts < load_date - 3, false) AS expired,
           CASE WHEN isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
                THEN price * volume END AS notional
    FROM loads
    JOIN (SELECT DISTINCT ON (uuid) * FROM trades)
      ON timezone('UTC', ingest_timestamp)::DATE <= load_date
)
SELECT load_date, loaded_rows, count(*) FILTER (NOT expired) AS detail_rows,
       count(DISTINCT (symbol, date_trunc('hour', ts))) FILTER (expired) AS history_groups,
       count(*) FILTER (expired) AS history_trades,
       coalesce(sum(notional) FILTER (expired), 0) AS history_notional
FROM held
GROUP BY ALL
