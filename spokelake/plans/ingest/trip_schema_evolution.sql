SELECT 'history' AS source, *, NULL::DATE AS billdate FROM trips
UNION ALL
SELECT channel, load_period, unnest(trip), if(schema_name = 'trip_v2.json', billdate, NULL)
FROM {{channel_trips}}
WHERE schema_name = 'trip_v1.json' AND NOT is_bad OR schema_name = 'trip_v2.json' AND NOT is_bad_v2
