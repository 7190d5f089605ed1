WITH listed AS (
    SELECT lookup_id, looked_up_at, unnest(results, recursive := true),
           generate_subscripts(results, 1) AS place
    FROM symbol_lookups
), sightings AS (
    SELECT symbol, looked_up_at, last(description ORDER BY lookup_id, place) AS description
    FROM listed
    WHERE symbol IS NOT NULL AND description IS NOT NULL
    GROUP BY ALL
), openings AS (
    SELECT *
    FROM sightings
    QUALIFY description
        IS DISTINCT FROM lag(description) OVER (PARTITION BY symbol ORDER BY looked_up_at)
)
SELECT symbol, (row_number() OVER history)::INT AS version_no, description,
       looked_up_at AS valid_from, lead(looked_up_at) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY symbol ORDER BY looked_up_at)
