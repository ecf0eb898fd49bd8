SELECT unnest(trip) FROM (SELECT DISTINCT trip FROM {{json_trips}} WHERE NOT is_bad)
