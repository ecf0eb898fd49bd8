-- What every lookup by station, by date or by both finds in a full scan.
WITH dated AS (SELECT startstationid, starttime::DATE AS start_date, tripduration FROM trips)
SELECT ['both', 'station', 'date'][1 + grouping(startstationid, start_date)] AS kind,
       startstationid, start_date, count(*) AS trip_count,
       coalesce(sum(tripduration), 0)::BIGINT AS duration_sum
FROM dated
GROUP BY GROUPING SETS ((startstationid, start_date), (startstationid), (start_date))
HAVING (startstationid IS NOT NULL OR grouping(startstationid) = 1)
   AND (start_date IS NOT NULL OR grouping(start_date) = 1)
