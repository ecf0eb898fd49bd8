SELECT load_period, if(is_bad, 'error', 'canonical') AS zone,
       strftime(make_timestamp(reported * 1000000), '%Y-%m-%d %H:%M:%S') AS last_updated,
       address, renting, "returning", uid, empty_slots, free_bikes, id, latitude, longitude, name,
       polled_at AS "timestamp", if(is_bad, element::VARCHAR, NULL) AS Corrupted
FROM {{station_elements}}
UNION ALL BY NAME
SELECT load_period, 'error' AS zone, body AS Corrupted
FROM {{station_listings}}
WHERE status IN ('unparseable', 'not_array')
