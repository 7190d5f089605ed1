WITH dated AS (
    SELECT DISTINCT uuid, symbol, timezone('UTC', trade_timestamp)::DATE AS trade_date, price, volume
    FROM trades
)
SELECT *, count(*) OVER stratum / least(count(*) OVER stratum, 20) AS sample_weight
FROM dated
WINDOW stratum AS (PARTITION BY symbol, trade_date)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY uuid) <= 20
