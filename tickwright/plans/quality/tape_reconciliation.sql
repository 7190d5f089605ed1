WITH standing AS (
    SELECT *
    FROM tape_reports
    QUALIFY row_number() OVER (PARTITION BY trade_ref ORDER BY revision DESC, report_id DESC) = 1
        AND report_kind <> 'cancel'
), sides AS (
    SELECT 'tape' AS side, symbol, executed_at AS exact, price, quantity AS volume FROM standing
    UNION ALL
    SELECT DISTINCT ON (uuid) 'detail', symbol, trade_timestamp, price, volume FROM trades
), counted AS (
    SELECT symbol, time_bucket(INTERVAL 1 MILLISECOND, timezone('UTC', exact)) AS ts, price, volume,
           count(*) FILTER (side = 'detail') AS in_detail, count(*) FILTER (side = 'tape') AS on_tape
    FROM sides
    WHERE symbol IS NOT NULL AND exact IS NOT NULL AND isfinite(price) AND isfinite(volume)
    GROUP BY ALL
)
SELECT symbol, date_trunc('hour', ts) AS hour_start,
       sum(least(in_detail, on_tape))::BIGINT AS matched,
       sum(greatest(in_detail - on_tape, 0))::BIGINT AS only_detail,
       sum(greatest(on_tape - in_detail, 0))::BIGINT AS only_tape
FROM counted
WHERE date_trunc('hour', ts) IN (SELECT date_trunc('hour', ts) FROM counted WHERE on_tape > 0)
GROUP BY ALL
