SELECT load_period, bikeid, starttime, tripduration,
       concat_ws(',',
           if(tripduration IS NULL, 'no_duration', NULL),
           if(starttime IS NULL OR stoptime IS NULL, 'no_time', NULL),
           if(bikeid IS NULL OR startstationid IS NULL OR endstationid IS NULL, 'no_id', NULL),
           if(tripduration <= 0, 'not_positive', NULL),
           if(stoptime < starttime, 'stop_before_start', NULL),
           if(abs(tripduration - epoch(stoptime - starttime)) > 60, 'duration_mismatch', NULL),
           if(NOT is_located, 'bad_position', NULL),
           if(year(starttime) - birthyear NOT BETWEEN 5 AND 100, 'odd_age', NULL)
       ) AS broken_rules
FROM {{located_trips}}
WHERE broken_rules <> ''
