WITH polls AS (
    SELECT stationid, polled_at,
           epoch_us(polled_at) - epoch_us(max(last_updated)) AS micros,
           micros // 1000000 - (micros % 1000000 < 0)::INTEGER AS lag_seconds,
           bool_or(is_renting = 0 OR is_returning = 0) AS is_closed
    FROM station_status
    WHERE stationid IS NOT NULL AND polled_at IS NOT NULL
    GROUP BY stationid, polled_at
)
SELECT stationid, polled_at::DATE AS poll_date, count(*) AS poll_count,
       count(*) FILTER (lag_seconds > 3600) AS stale_polls,
       count(*) FILTER (lag_seconds IS NULL) AS undated_polls,
       count(*) FILTER (is_closed) AS closed_polls, max(lag_seconds) AS max_lag
FROM polls
GROUP BY ALL
