WITH loads AS (
    SELECT *, row_number() OVER (ORDER BY revision, load_period) AS number
    FROM (SELECT DISTINCT revision, load_period FROM trip_lines)
), versions AS (
    SELECT number AS version, number AS applied FROM loads
    UNION ALL
    SELECT max(number) + 1, max(number) - 1 FROM loads
), states AS (
    SELECT version::INT AS version, load_period, max(revision) AS revision,
           unnest(['canonical', 'error']) AS zone
    FROM (SELECT * FROM versions JOIN loads ON number <= applied)
    GROUP BY version, load_period
), totals AS (
    SELECT load_period, revision, if(is_bad, 'error', 'canonical') AS zone, count(*) AS row_count,
           sum(trip.tripduration) AS duration_sum
    FROM {{csv_trips}}
    GROUP BY ALL
)
SELECT version, load_period, zone, revision, coalesce(row_count, 0) AS row_count,
       coalesce(duration_sum, 0)::BIGINT AS duration_sum
FROM states LEFT JOIN totals USING (load_period, revision, zone)
