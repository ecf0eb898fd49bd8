WITH files AS (
    SELECT 'trip_lines' AS dataset, load_period, file_id, sum(strlen(line) + 1) AS bytes
    FROM trip_lines GROUP BY ALL
    UNION ALL
    SELECT 'trip_json_lines', load_period, file_id, sum(strlen(line) + 1)
    FROM trip_json_lines GROUP BY ALL
    UNION ALL
    SELECT 'station_docs', load_period, doc_id, strlen(body) + 1 FROM station_docs
)
SELECT 'bike-data' AS product, 'raw' AS zone, dataset, load_period, count(*) AS file_count,
       sum(bytes)::BIGINT AS total_bytes, min(bytes)::BIGINT AS smallest_bytes,
       max(bytes)::BIGINT AS largest_bytes
FROM files
GROUP BY dataset, load_period
