WITH linked AS (
    SELECT bikeid, stoptime, endstationid AS from_station,
           lead(startstationid) OVER w AS to_station, lead(starttime) OVER w AS next_start
    FROM (SELECT DISTINCT bikeid, starttime, stoptime, startstationid, endstationid FROM trips
          WHERE bikeid IS NOT NULL AND starttime IS NOT NULL)
    WINDOW w AS (
        PARTITION BY bikeid
        ORDER BY starttime, stoptime NULLS FIRST, startstationid NULLS FIRST,
                 endstationid NULLS FIRST)
)
SELECT from_station, to_station, count(*) AS move_count, count(DISTINCT bikeid) AS bike_count,
       avg(epoch(next_start - stoptime)) AS mean_idle_seconds
FROM linked
WHERE from_station <> to_station AND next_start >= stoptime
GROUP BY ALL
