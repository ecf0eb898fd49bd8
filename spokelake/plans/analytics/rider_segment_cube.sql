WITH labelled AS (
    SELECT bikeid, tripduration, year(starttime) - birthyear AS age,
           if(usertype IN ('Subscriber', 'Customer'), usertype, 'unknown') AS kind,
           if(gender IN (1, 2), gender::VARCHAR, 'unknown') AS sex,
           if(age BETWEEN 5 AND 100, (age // 10 * 10)::VARCHAR, 'unknown') AS decade
    FROM trips
)
SELECT coalesce(kind, 'all') AS usertype, coalesce(sex, 'all') AS gender,
       coalesce(decade, 'all') AS age_decade, count(*) AS trip_count,
       count(DISTINCT bikeid) AS bike_count,
       avg(tripduration) FILTER (tripduration > 0) AS mean_duration
FROM labelled
GROUP BY CUBE (kind, sex, decade)
HAVING count(*) > 0
