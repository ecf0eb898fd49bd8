WITH matched AS (
    SELECT bikeid, starttime, startstationid, polled_at, free_bikes, empty_slots,
           polled_at >= starttime - INTERVAL 6 HOURS AS is_fresh
    FROM trips ASOF LEFT JOIN {{station_readings}}
        ON startstationid = stationid AND starttime >= polled_at
)
SELECT bikeid, starttime, startstationid, if(is_fresh, polled_at, NULL) AS polled_at,
       if(is_fresh, free_bikes, NULL) AS free_bikes, if(is_fresh, empty_slots, NULL) AS empty_slots
FROM matched
