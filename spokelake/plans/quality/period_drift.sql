WITH months AS (
    SELECT load_period, lag(load_period) OVER (ORDER BY load_period) AS previous_period
    FROM (SELECT DISTINCT load_period FROM trips)
    QUALIFY previous_period IS NOT NULL
),
cells AS (
    SELECT load_period,
           unnest(['usertype', 'gender', 'birthyear', 'startstationid', 'start_hour']) AS feature,
           unnest([usertype, gender::VARCHAR, birthyear::VARCHAR, startstationid::VARCHAR,
                   hour(starttime)::VARCHAR]) AS content
    FROM trips
),
shares AS (
    SELECT load_period, feature, content,
           count(*) / sum(count(*)) OVER (PARTITION BY load_period, feature) AS share
    FROM cells GROUP BY load_period, feature, content
),
compared AS (
    SELECT m.load_period, feature, previous_period, content,
           coalesce(sum(share) FILTER (s.load_period = m.load_period), 0) AS later,
           coalesce(sum(share) FILTER (s.load_period = previous_period), 0) AS earlier
    FROM months AS m JOIN shares AS s ON s.load_period IN (m.load_period, previous_period)
    GROUP BY ALL
)
SELECT load_period, feature, previous_period, sum(abs(later - earlier)) / 2 AS distance,
       count(*) FILTER (earlier = 0) AS new_values, count(*) FILTER (later = 0) AS lost_values
FROM compared
GROUP BY ALL
