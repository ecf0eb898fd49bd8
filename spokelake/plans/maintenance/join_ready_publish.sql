WITH departures AS (
    SELECT startstationid AS stationid, starttime::DATE AS day, count(*) AS trip_count
    FROM trips GROUP BY ALL
), polls AS (
    SELECT stationid, polled_at::DATE AS day, count(*) AS feed_rows,
           count(*) FILTER (free_bikes = 0) AS empty_rows
    FROM station_status GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM trips) AS trip_table_rows,
       (SELECT count(*) FROM station_status) AS status_table_rows
FROM departures JOIN polls USING (stationid, day)
