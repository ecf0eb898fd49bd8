WITH months AS (
    SELECT 'tripdata' AS feed, load_period FROM trip_lines
    UNION
    SELECT 'stationdata', load_period FROM station_docs
),
datasets AS (
    SELECT *, feed || load_period || if(zone = 'error', '_err', '') AS dataset
    FROM (SELECT *, unnest(['canonical', 'error']) AS zone FROM months)
),
records AS (
    SELECT 'tripdata' AS feed, load_period, zone, Corrupted, tripduration AS amount, 1 AS one
    FROM {{trip_ingest}}
    UNION ALL
    SELECT 'stationdata', load_period, zone, Corrupted, free_bikes, 1 FROM {{station_ingest}}
)
SELECT dataset, zone, load_period, 'bike-data/' || zone || '/' || dataset || '.parquet' AS path,
       count(one) AS row_count, count(Corrupted) AS marked_rows,
       coalesce(sum(amount), 0)::BIGINT AS value_sum
FROM datasets LEFT JOIN records USING (feed, load_period, zone)
GROUP BY ALL
