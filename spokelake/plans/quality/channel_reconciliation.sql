WITH rides AS (
    SELECT channel, bikeid, date_trunc('minute', starttime) AS started,
           max(tripduration) AS duration
    FROM {{channel_trips}}
    WHERE NOT is_bad AND bikeid IS NOT NULL AND starttime IS NOT NULL
    GROUP BY ALL
)
SELECT started::DATE AS start_date,
       count(*) FILTER (c.channel < j.channel AND c.duration IS NOT DISTINCT FROM j.duration)
           AS agreeing,
       count(*) FILTER (c.channel < j.channel AND c.duration IS DISTINCT FROM j.duration)
           AS differing,
       count(*) FILTER (j.channel IS NULL) AS csv_only,
       count(*) FILTER (c.channel IS NULL) AS json_only
FROM (FROM rides WHERE channel = 'csv') AS c
FULL JOIN (FROM rides WHERE channel = 'json') AS j USING (bikeid, started)
GROUP BY ALL
