WITH intervals AS (
    SELECT stationid, polled_at AS gap_start,
           lead(polled_at) OVER (PARTITION BY stationid ORDER BY polled_at) AS gap_end,
           (epoch_us(gap_end) - epoch_us(polled_at)) // 1000000 AS gap_seconds
    FROM (SELECT DISTINCT stationid, polled_at FROM station_status
          WHERE stationid IS NOT NULL AND polled_at IS NOT NULL)
    QUALIFY gap_end IS NOT NULL
),
usual AS (
    SELECT stationid, list_sort(list(gap_seconds))[(count(*) + 1) // 2] AS usual_seconds
    FROM intervals GROUP BY stationid
)
SELECT * FROM intervals JOIN usual USING (stationid) WHERE gap_seconds > 3 * usual_seconds
