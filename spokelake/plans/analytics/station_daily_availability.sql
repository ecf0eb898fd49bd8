WITH held AS (
    SELECT *, lead(polled_at) OVER (PARTITION BY stationid ORDER BY polled_at) AS next_polled,
           least(next_polled, polled_at + INTERVAL 6 HOURS) AS held_until
    FROM {{station_readings}}
    QUALIFY next_polled IS NOT NULL
),
pieces AS (
    SELECT *, epoch_us(least(held_until, (service_date + 1)::TIMESTAMP))
              - epoch_us(greatest(polled_at, service_date::TIMESTAMP)) AS micros
    FROM (SELECT *, unnest([polled_at::DATE, polled_at::DATE + 1]) AS service_date FROM held)
)
SELECT stationid, service_date, sum(micros) / 1e6 AS covered_seconds,
       sum(free_bikes::HUGEINT * micros) / sum(micros) AS mean_free_bikes,
       sum(if(free_bikes = 0, micros, 0)) / sum(micros) AS empty_share,
       sum(if(empty_slots = 0, micros, 0)) / sum(micros) AS full_share
FROM pieces
WHERE micros > 0
GROUP BY ALL
