WITH usable AS (
    SELECT uuid, symbol, timezone('UTC', trade_timestamp) AS ts, price, volume
    FROM trades
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
      AND epoch_us(ingest_timestamp) - epoch_us(trade_timestamp) BETWEEN -15000000 AND 604800000000
), marks AS (
    SELECT asset_class, symbol, date_trunc('hour', ts) AS hour_start, median(price) AS mark,
           sum(price * volume) AS turnover
    FROM usable
    JOIN instruments USING (symbol)
    WHERE quote_asset = 'DLR' AND isfinite(volume) AND volume > 0
    GROUP BY ALL
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY asset_class ORDER BY hour_start::DATE) AS day_no
    FROM marks
), hours AS (
    SELECT DISTINCT asset_class, day_no, hour_start FROM numbered
), members AS (
    SELECT asset_class, day_no + 1 AS day_no, symbol, sum(turnover) AS weight,
           arg_max(mark, hour_start) AS last_mark
    FROM numbered
    GROUP BY ALL
), changes AS (
    SELECT h.asset_class, h.day_no, h.hour_start, count(m.symbol) AS member_count,
           coalesce(sum(weight * k.mark / last_mark) / sum(weight), 1) AS change
    FROM hours h
    LEFT JOIN members m USING (asset_class, day_no)
    ASOF LEFT JOIN marks k ON k.symbol = m.symbol AND k.hour_start <= h.hour_start
    GROUP BY ALL
), finals AS (
    SELECT asset_class, day_no + 1 AS day_no, product(arg_max(change, hour_start))
           OVER (PARTITION BY asset_class ORDER BY changes.day_no) AS carried
    FROM changes
    GROUP BY asset_class, changes.day_no
)
SELECT asset_class, hour_start, 100 * coalesce(carried, 1) * change AS index_level, member_count
FROM changes
LEFT JOIN finals USING (asset_class, day_no)
