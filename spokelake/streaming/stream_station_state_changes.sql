SELECT stationid, polled_at AS changed_at,
       lag(state) OVER (PARTITION BY stationid ORDER BY polled_at) AS old_state, state AS new_state
FROM {{station_readings}}
QUALIFY old_state IS DISTINCT FROM state
