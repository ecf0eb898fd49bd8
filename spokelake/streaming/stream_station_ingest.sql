SELECT id, polled_at, free_bikes, empty_slots, name,
       count(*) OVER (PARTITION BY id) AS element_count
FROM {{station_elements}}
WHERE NOT is_bad AND id IS NOT NULL AND polled_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY polled_at DESC, free_bikes DESC, empty_slots DESC, name DESC) = 1
