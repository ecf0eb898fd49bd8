WITH profiles AS (
    SELECT stationid, count(*) AS feed_rows, count(*) FILTER (free_bikes = 0) AS empty_rows,
        max(free_bikes) AS most_bikes
    FROM station_status GROUP BY stationid
)
SELECT trips.*, feed_rows, empty_rows, most_bikes
FROM trips LEFT JOIN profiles ON stationid = startstationid
