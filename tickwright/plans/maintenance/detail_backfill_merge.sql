WITH standing AS (
    SELECT *
    FROM tape_reports
    QUALIFY row_number() OVER (PARTITION BY trade_ref ORDER BY revision DESC, report_id DESC) = 1
        AND report_kind <> 'cancel'
)
SELECT trade_ref, symbol,
       time_bucket(INTERVAL 1 MILLISECOND, timezone('UTC', executed_at)) AS trade_timestamp,
       price, quantity AS volume
FROM standing r
WHERE symbol IS NOT NULL AND executed_at IS NOT NULL AND isfinite(price) AND isfinite(quantity)
  AND NOT EXISTS (
    SELECT 1
    FROM trades t
    WHERE t.symbol = r.symbol AND t.price = r.price AND t.volume = r.quantity
      AND abs(epoch_us(t.trade_timestamp) - epoch_us(r.executed_at)) <= 1000000)
