WITH newest AS (
    SELECT load_period, max(revision) AS revision FROM trip_lines GROUP BY ALL
), facts AS (
    SELECT channel, load_period, unnest(trip)
    FROM {{channel_trips}} t
    WHERE NOT is_bad AND bikeid IS NOT NULL AND starttime IS NOT NULL
      AND (channel = 'json'
           OR revision = (SELECT revision FROM newest WHERE load_period = t.load_period))
    QUALIFY row_number() OVER (
        PARTITION BY bikeid, date_trunc('minute', starttime)
        ORDER BY channel, delivered_at DESC, file_id DESC, line_no DESC, record_no DESC) = 1
), names AS (
    SELECT uid, name
    FROM {{station_elements}}
    WHERE NOT is_bad AND name IS NOT NULL AND polled_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY polled_at DESC, name DESC) = 1
)
SELECT bikeid, starttime, channel, load_period, tripduration, usertype,
       startstationid, s.name AS start_name, endstationid, e.name AS end_name
FROM facts
LEFT JOIN names s ON s.uid = startstationid::VARCHAR
LEFT JOIN names e ON e.uid = endstationid::VARCHAR
