WITH candidates AS (
    SELECT id, polled_at, name, latitude, longitude, free_bikes, empty_slots FROM station_status
    UNION ALL
    SELECT id, polled_at, name, latitude, longitude, free_bikes, empty_slots
    FROM {{station_elements}}
    WHERE NOT is_bad
)
SELECT *, min(polled_at) OVER (PARTITION BY id) AS first_polled
FROM candidates
WHERE id IS NOT NULL AND polled_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY polled_at DESC, free_bikes DESC, empty_slots DESC, name DESC, latitude DESC,
             longitude DESC) = 1
