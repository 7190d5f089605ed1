WITH cells AS (
    SELECT timezone('UTC', ingest_timestamp)::DATE AS ingest_date,
           unnest(['uuid', 'trade_conditions', 'price', 'symbol', 'trade_timestamp', 'volume'])
               AS column_name,
           unnest([uuid, to_json(trade_conditions)::VARCHAR, if(price = 0, 0, price)::VARCHAR,
                   symbol, epoch_us(trade_timestamp)::VARCHAR, if(volume = 0, 0, volume)::VARCHAR])
               AS cell
    FROM trades
), frequencies AS (
    SELECT ingest_date, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
)
SELECT ingest_date, column_name, sum(n)::BIGINT AS row_count,
       sum(if(cell IS NULL, n, 0))::BIGINT AS null_count, count(cell) AS distinct_count,
       max(if(cell IS NULL, 0, n)) AS top_count
FROM frequencies
GROUP BY ALL
