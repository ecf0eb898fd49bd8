-- One row per station and poll, with the largest counts among its rows that aren't negative.
SELECT *,
       CASE WHEN free_bikes = 0 THEN 'empty' WHEN empty_slots = 0 THEN 'full' ELSE 'normal' END
           AS state
FROM (
    SELECT stationid, polled_at, max(free_bikes) AS free_bikes, max(empty_slots) AS empty_slots
    FROM station_status
    WHERE stationid IS NOT NULL AND polled_at IS NOT NULL AND free_bikes >= 0 AND empty_slots >= 0
    GROUP BY ALL
)
