WITH days AS (
    SELECT starttime::DATE AS trip_date, usertype, count(*) AS trip_count,
           count(DISTINCT bikeid) AS bike_count,
           avg(tripduration) FILTER (tripduration > 0) AS mean_duration
    FROM trips
    WHERE starttime IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(trip_count) OVER (
           PARTITION BY usertype ORDER BY trip_date
           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)::BIGINT AS trips_7d
FROM days
