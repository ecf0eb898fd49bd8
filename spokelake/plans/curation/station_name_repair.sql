WITH mentions AS (SELECT stationid, name FROM {{trip_ends}} WHERE stationid IS NOT NULL),
chosen AS (
    SELECT stationid, name AS chosen
    FROM mentions
    WHERE name IS NOT NULL
    GROUP BY stationid, name
    QUALIFY row_number() OVER (PARTITION BY stationid ORDER BY count(*) DESC, name) = 1
)
SELECT stationid, chosen AS name, count(*) AS mentions, count(DISTINCT mentions.name) AS spellings,
       count(*) FILTER (mentions.name IS DISTINCT FROM chosen) AS repaired
FROM mentions LEFT JOIN chosen USING (stationid)
GROUP BY stationid, chosen
