SELECT bikeid, count(*) AS trip_count, coalesce(sum(tripduration), 0)::BIGINT AS duration_sum
FROM trips WHERE bikeid IS NOT NULL GROUP BY bikeid
