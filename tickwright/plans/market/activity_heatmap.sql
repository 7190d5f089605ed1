WITH zoned AS MATERIALIZED (
    SELECT *
    FROM instruments
    WHERE time_zone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' OR name = 'UTC')
), placed AS (
    SELECT venue, symbol, isodow(timezone(time_zone, trade_timestamp))::INT AS local_weekday,
           hour(timezone(time_zone, trade_timestamp))::INT AS local_hour
    FROM trades
    JOIN zoned USING (symbol)
    WHERE trade_timestamp IS NOT NULL
), weeks AS (
    SELECT venue, count(*) AS total, unnest(range(168))::INT AS cell FROM placed GROUP BY venue
), cells AS (
    SELECT venue, total, cell // 24 + 1 AS local_weekday, cell % 24 AS local_hour FROM weeks
)
SELECT venue, local_weekday, local_hour, count(symbol) AS trade_count,
       count(DISTINCT symbol) AS symbol_count, count(symbol) / max(total) AS venue_share
FROM cells
LEFT JOIN placed USING (venue, local_weekday, local_hour)
GROUP BY ALL
