WITH ridden AS (
    SELECT stationid, count(*) FILTER (departs) AS departures,
           count(*) FILTER (NOT departs) AS arrivals, max(moment) FILTER (departs) AS last_departure
    FROM {{trip_ends}} WHERE stationid IS NOT NULL GROUP BY ALL
),
polled AS (
    SELECT stationid, count(*) AS feed_rows, max(polled_at) AS last_polled
    FROM station_status WHERE stationid IS NOT NULL GROUP BY ALL
)
SELECT stationid,
       CASE WHEN polled.feed_rows IS NULL THEN 'trips_only'
            WHEN ridden.departures IS NULL THEN 'feed_only' ELSE 'both' END AS presence,
       coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       coalesce(feed_rows, 0) AS feed_rows, last_departure, last_polled
FROM ridden FULL JOIN polled USING (stationid)
