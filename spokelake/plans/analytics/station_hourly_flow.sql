WITH hours AS (
    SELECT stationid, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals
    FROM {{trip_ends}}
    WHERE stationid IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL
)
SELECT *, arrivals - departures AS net,
       sum(arrivals - departures) OVER (
           PARTITION BY stationid, hour_start::DATE ORDER BY hour_start)::BIGINT AS day_balance
FROM hours
