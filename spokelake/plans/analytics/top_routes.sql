WITH routes AS (
    SELECT startstationid, endstationid, count(*) AS trip_count,
           list_sort(list(tripduration) FILTER (tripduration > 0)) AS durations,
           avg(CASE WHEN is_located THEN 2 * 6371000 * asin(least(1, sqrt(
               sin(radians(endstationlatitude - startstationlatitude) / 2) ** 2
               + cos(radians(startstationlatitude)) * cos(radians(endstationlatitude))
               * sin(radians(endstationlongitude - startstationlongitude) / 2) ** 2))) END)
               AS mean_metres
    FROM {{located_trips}}
    WHERE startstationid IS NOT NULL AND endstationid IS NOT NULL
    GROUP BY startstationid, endstationid
)
SELECT startstationid,
       row_number() OVER (
           PARTITION BY startstationid ORDER BY trip_count DESC, endstationid)::INTEGER
           AS route_rank,
       endstationid, trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY startstationid) AS share,
       durations[(len(durations) + 1) // 2] AS median_duration, mean_metres
FROM routes
QUALIFY route_rank <= 5
