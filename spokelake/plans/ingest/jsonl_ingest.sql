SELECT load_period, if(is_bad, 'error', 'canonical') AS zone, unnest(trip),
       if(is_bad, line, NULL) AS Corrupted
FROM {{json_trips}}
