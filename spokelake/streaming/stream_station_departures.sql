WITH placed AS (
    SELECT startstationid, usertype, time_bucket(INTERVAL 30 MINUTES, starttime) AS half_hour
    FROM {{json_trips}}
    WHERE NOT is_bad AND startstationid IS NOT NULL AND starttime IS NOT NULL
)
SELECT startstationid, window_start, count(*) AS departures,
       count(*) FILTER (usertype = 'Customer') AS customer_departures
FROM (SELECT *, unnest([half_hour, half_hour - INTERVAL 30 MINUTES]) AS window_start FROM placed)
GROUP BY ALL
