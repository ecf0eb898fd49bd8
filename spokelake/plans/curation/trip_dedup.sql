SELECT *, count(*) OVER (PARTITION BY bikeid, starttime) AS copies
FROM trips
WHERE bikeid IS NOT NULL AND starttime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bikeid, starttime
    ORDER BY load_period DESC, stoptime DESC, tripduration DESC, startstationid DESC,
             startstationname DESC, startstationlatitude DESC, startstationlongitude DESC,
             endstationid DESC, endstationname DESC, endstationlatitude DESC,
             endstationlongitude DESC, usertype DESC, birthyear DESC, gender DESC) = 1
UNION ALL
SELECT *, count(*) FROM trips WHERE bikeid IS NULL OR starttime IS NULL GROUP BY ALL
