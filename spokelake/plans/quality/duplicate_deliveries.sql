WITH deliveries AS (
    SELECT 'csv' AS channel, file_id AS delivery_id, list(line ORDER BY line_no) AS content,
           max(delivered_at) AS arrived_at
    FROM trip_lines GROUP BY file_id
    UNION ALL
    SELECT 'json', file_id, list(line ORDER BY line_no), max(delivered_at)
    FROM trip_json_lines GROUP BY file_id
    UNION ALL
    SELECT 'station', doc_id, [body], delivered_at FROM station_docs
)
SELECT channel, delivery_id,
       first(delivery_id) OVER (PARTITION BY channel, content ORDER BY arrived_at, delivery_id)
           AS original_id,
       count(*) OVER (PARTITION BY channel, content) AS copy_count
FROM deliveries
QUALIFY delivery_id <> original_id
