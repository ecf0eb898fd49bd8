SELECT load_period, tripduration::BIGINT AS duration_seconds,
       * EXCLUDE (load_period, tripduration, birthyear),
       CASE WHEN tripduration > 24 * 3600 THEN 'overlong' END AS review_reason
FROM trips
