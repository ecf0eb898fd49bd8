WITH RECURSIVE links AS (SELECT stationid, other FROM {{station_distances}} WHERE metres <= 300),
reach AS (
    SELECT stationid, other FROM links
    UNION
    SELECT reach.stationid, links.other FROM reach JOIN links ON reach.other = links.stationid
)
SELECT *
FROM (SELECT stationid, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL)
JOIN (SELECT stationid, count(*) - 1 AS link_count FROM links GROUP BY stationid) USING (stationid)
