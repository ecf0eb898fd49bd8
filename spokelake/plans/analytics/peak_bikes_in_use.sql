WITH rides AS (
    SELECT bikeid, starttime, stoptime FROM trips
    WHERE bikeid IS NOT NULL AND stoptime > starttime AND stoptime <= starttime + INTERVAL 24 HOURS
),
moments AS (
    SELECT moment, lead(moment) OVER (ORDER BY moment) AS next_moment
    FROM (SELECT DISTINCT unnest([starttime, stoptime, stoptime::DATE::TIMESTAMP]) AS moment
          FROM rides)
),
levels AS (
    SELECT moment, epoch_us(next_moment) - epoch_us(moment) AS micros,
           count(DISTINCT bikeid) AS bikes
    FROM moments JOIN rides ON moment >= starttime AND moment < stoptime
    GROUP BY ALL
)
SELECT moment::DATE AS use_date, max(bikes) AS peak_bikes,
       first(moment ORDER BY bikes DESC, moment) AS peak_at,
       (sum(bikes * micros) // 1000000)::BIGINT AS bike_seconds
FROM levels
GROUP BY use_date
