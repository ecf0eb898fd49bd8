WITH winners AS (
    SELECT load_period, unnest(trip)
    FROM {{csv_trips}}
    WHERE NOT is_bad AND bikeid IS NOT NULL AND starttime IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bikeid, starttime
        ORDER BY revision DESC, delivered_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT 'kept' AS change, * FROM trips ANTI JOIN winners USING (bikeid, starttime)
UNION ALL
SELECT 'updated', * FROM winners SEMI JOIN trips USING (bikeid, starttime)
UNION ALL
SELECT 'inserted', * FROM winners ANTI JOIN trips USING (bikeid, starttime)
