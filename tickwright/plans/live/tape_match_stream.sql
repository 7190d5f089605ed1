SELECT report_id, uuid, trade_ref, r.symbol,
       epoch_us(executed_at) - epoch_us(trade_timestamp) AS clock_gap_us
FROM tape_reports r
LEFT JOIN (SELECT DISTINCT * FROM trades WHERE NOT isnan(price) AND NOT isnan(volume)) t
       ON t.symbol = r.symbol AND t.price = r.price AND t.volume = r.quantity
      AND abs(epoch_us(executed_at) - epoch_us(trade_timestamp)) <= 1000000
WHERE report_kind = 'new'
