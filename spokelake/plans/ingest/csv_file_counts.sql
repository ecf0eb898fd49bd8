-- Each trip file with its arrival and its numbers of good and bad records.
SELECT file_id, arrived_at,
       count(*) FILTER (NOT is_bad) AS good_rows, count(*) FILTER (is_bad) AS bad_rows
FROM (SELECT file_id, max(delivered_at) AS arrived_at FROM trip_lines GROUP BY ALL)
LEFT JOIN {{csv_trips}} USING (file_id)
GROUP BY ALL
