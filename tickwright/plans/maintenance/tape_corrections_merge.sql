WITH standing AS (
    SELECT *
    FROM tape_reports
    QUALIFY row_number() OVER (PARTITION BY trade_ref ORDER BY revision DESC, report_id DESC) = 1
        AND report_kind <> 'cancel'
)
SELECT trade_ref, report_id, revision, symbol, executed_at, price, quantity FROM standing
