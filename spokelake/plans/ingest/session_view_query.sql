SELECT if(is_bad, 'tripdata_err', 'tripdata') AS view_name, load_period, usertype,
       count(*) AS row_count, sum(tripduration)::BIGINT AS duration_sum
FROM {{csv_trips}}
GROUP BY ALL
