SELECT load_period, revision, if(is_bad, 'error', 'canonical') AS zone, unnest(trip),
       if(is_bad, line, NULL) AS Corrupted
FROM {{csv_trips}}
SEMI JOIN (SELECT load_period, max(revision) AS revision FROM trip_lines GROUP BY ALL)
    USING (load_period, revision)
