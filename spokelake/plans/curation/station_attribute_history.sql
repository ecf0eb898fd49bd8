WITH kept AS (
    SELECT stationid, polled_at, name, latitude, longitude
    FROM {{located_status}}
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stationid, polled_at ORDER BY name DESC, latitude DESC, longitude DESC) = 1
),
marked AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER w OR latitude <> lag(latitude) OVER w
              OR longitude <> lag(longitude) OVER w AS opens
    FROM kept
    WINDOW w AS (PARTITION BY stationid ORDER BY polled_at)
),
versions AS (
    SELECT stationid, version_no, name, latitude, longitude, min(polled_at) AS valid_from,
           count(*) AS poll_count
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY stationid ORDER BY polled_at)::INTEGER
                        AS version_no
          FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (poll_count),
       lead(valid_from) OVER (PARTITION BY stationid ORDER BY version_no) AS valid_to, poll_count
FROM versions
