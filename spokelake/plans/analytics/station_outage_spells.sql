WITH placed AS (
    SELECT *, lead(polled_at) OVER (PARTITION BY stationid ORDER BY polled_at) AS next_polled,
           row_number() OVER (PARTITION BY stationid ORDER BY polled_at)
               - row_number() OVER (PARTITION BY stationid, state ORDER BY polled_at) AS spell
    FROM {{station_readings}}
)
SELECT stationid, min(polled_at) AS started_at, state,
       last(next_polled ORDER BY polled_at) AS ended_at, count(*) AS reading_count,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds
FROM placed
WHERE state <> 'normal'
GROUP BY stationid, state, spell
