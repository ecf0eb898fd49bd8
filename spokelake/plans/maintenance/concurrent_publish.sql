WITH loads AS (
    SELECT row_number() OVER (ORDER BY revision DESC, load_period) AS turn, 'load' AS writer, *,
           revision = max(revision) OVER (PARTITION BY load_period) AS commits
    FROM (SELECT DISTINCT load_period, revision FROM trip_lines)
), writers AS (
    FROM loads
    UNION ALL SELECT count(*) + 1, 'append', NULL, NULL, true FROM loads
    UNION ALL SELECT count(*) + 2, 'compaction', NULL, NULL, true FROM loads
), published AS (
    SELECT turn AS since, is_bad, trip.tripduration
    FROM {{csv_trips}} JOIN loads USING (load_period, revision) WHERE commits
    UNION ALL
    SELECT (SELECT count(*) + 1 FROM loads), is_bad, trip.tripduration FROM {{json_trips}}
)
SELECT turn::INT AS turn, writer, load_period, revision,
       if(commits, 'committed', 'superseded') AS outcome,
       count(*) FILTER (NOT is_bad) AS canonical_rows, count(*) FILTER (is_bad) AS error_rows,
       coalesce(sum(tripduration) FILTER (NOT is_bad), 0)::BIGINT AS duration_sum
FROM writers LEFT JOIN published ON since <= turn
GROUP BY ALL
