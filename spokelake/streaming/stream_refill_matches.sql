SELECT stationid, polled_at, count(stoptime) AS return_count, min(stoptime) AS first_return
FROM (SELECT DISTINCT stationid, polled_at FROM station_status
      WHERE stationid IS NOT NULL AND polled_at IS NOT NULL AND free_bikes = 0)
LEFT JOIN (SELECT DISTINCT bikeid, endstationid, stoptime FROM trips WHERE bikeid IS NOT NULL)
    ON endstationid = stationid
    AND stoptime > polled_at AND stoptime <= polled_at + INTERVAL 30 MINUTES
GROUP BY ALL
