WITH delays AS (
    SELECT load_period, revision, strftime(starttime, '%Y%m') AS trip_month,
           floor((epoch_us(delivered_at) - epoch_us(starttime)) / 1e6)::BIGINT AS delay
    FROM {{csv_trips}}
    WHERE NOT is_bad AND starttime IS NOT NULL
)
SELECT load_period, revision, trip_month, count(*) AS record_count,
       count(*) FILTER (delay > 604800) AS over_7_days,
       list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay,
       max(delay) AS max_delay, trip_month <> load_period AS out_of_period
FROM delays
GROUP BY load_period, revision, trip_month
