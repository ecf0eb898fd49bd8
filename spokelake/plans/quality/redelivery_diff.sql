WITH resent AS (
    SELECT load_period, min(revision) AS lowest, max(revision) AS highest
    FROM trip_lines GROUP BY ALL HAVING lowest < highest
),
counts AS (
    SELECT load_period, trip, count(*) FILTER (revision = lowest) AS old_count,
           count(*) FILTER (revision = highest) AS new_count
    FROM {{csv_trips}} JOIN resent USING (load_period)
    WHERE NOT is_bad
    GROUP BY ALL
)
SELECT load_period, unnest(trip), old_count, new_count FROM counts WHERE old_count <> new_count
