WITH usable AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price, volume
    FROM trades
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
      AND epoch_us(ingest_timestamp) - epoch_us(trade_timestamp) BETWEEN -15000000 AND 604800000000
), closes AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS start, last(price ORDER BY ts, uuid) AS price
    FROM usable
    GROUP BY ALL
), losses AS (
    SELECT symbol, start::DATE AS trade_date,
           1 - price / lag(price) OVER (PARTITION BY symbol, trade_date ORDER BY start) AS loss
    FROM closes
    QUALIFY loss IS NOT NULL
), days AS (
    SELECT symbol, trade_date, list(loss) AS own FROM losses GROUP BY ALL
), histories AS (
    SELECT d.symbol, d.trade_date, any_value(own) AS own, count(*) AS history_count,
           list(loss ORDER BY loss DESC)[:(count(*) + 19) // 20] AS worst
    FROM days d
    JOIN losses l ON l.symbol = d.symbol AND l.trade_date < d.trade_date
    GROUP BY d.symbol, d.trade_date
    HAVING count(*) >= 20
)
SELECT symbol, trade_date, history_count, worst[-1] AS value_at_risk,
       list_avg(worst) AS expected_shortfall, len(own) AS loss_count,
       len(list_filter(own, lambda loss: loss > worst[-1])) AS breach_count
FROM histories
