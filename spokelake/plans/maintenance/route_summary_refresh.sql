WITH latest AS (SELECT load_period, max(revision) AS revision FROM trip_lines GROUP BY ALL),
held AS (
    SELECT startstationid, endstationid, bikeid, tripduration, starttime
    FROM trips ANTI JOIN latest USING (load_period)
    UNION ALL
    SELECT trip.startstationid, trip.endstationid, trip.bikeid, trip.tripduration, trip.starttime
    FROM {{csv_trips}} SEMI JOIN latest USING (load_period, revision)
    WHERE NOT is_bad
)
SELECT startstationid, endstationid, count(*) AS trip_count, count(DISTINCT bikeid) AS bike_count,
       coalesce(sum(tripduration), 0)::BIGINT AS duration_sum,
       max(tripduration) AS longest_duration, max(starttime) AS last_start
FROM held
WHERE startstationid IS NOT NULL AND endstationid IS NOT NULL
GROUP BY ALL
