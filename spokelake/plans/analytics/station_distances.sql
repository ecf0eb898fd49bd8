-- The distance from each station to each one, itself included, at about the same latitude.
WITH positions AS (
    SELECT stationid, latitude, longitude
    FROM {{located_status}}
    QUALIFY row_number() OVER (
        PARTITION BY stationid ORDER BY polled_at DESC, latitude DESC, longitude DESC) = 1
)
SELECT a.stationid, b.stationid AS other,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS metres
FROM positions AS a
JOIN positions AS b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
