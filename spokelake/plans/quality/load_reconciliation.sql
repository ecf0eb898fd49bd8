WITH lines AS (
    SELECT 'csv' AS channel, load_period, file_id, line_no FROM trip_lines
    UNION ALL
    SELECT 'json', load_period, file_id, line_no FROM trip_json_lines
)
SELECT channel, load_period, file_id,
       count(DISTINCT line_no) AS line_count,
       count(*) FILTER (is_bad IS NULL) AS skipped_lines,
       count(*) FILTER (NOT is_bad) AS good_rows,
       count(*) FILTER (is_bad) AS bad_rows,
       avg(is_bad::INTEGER) AS bad_share,
       min(line_no) FILTER (is_bad) AS first_bad_line
FROM lines LEFT JOIN {{channel_trips}} USING (channel, load_period, file_id, line_no)
GROUP BY ALL
