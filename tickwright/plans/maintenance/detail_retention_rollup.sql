WITH cutoff AS (
    SELECT date_trunc('day', timezone('UTC', max(ingest_timestamp))) - INTERVAL 3 DAY FROM trades
), timed AS (
    SELECT *, timezone('UTC', trade_timestamp) AS ts, ts < (FROM cutoff) AS expired FROM trades
)
SELECT CASE WHEN expired THEN 'history' ELSE 'detail' END AS tier, symbol,
       date_trunc('hour', ts) AS hour_start, count(*) AS trade_count,
       sum(CASE WHEN isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
                THEN price * volume ELSE 0 END) AS notional
FROM timed
GROUP BY ALL
