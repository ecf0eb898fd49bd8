-- The feed rows that have a station, a time and a valid position.
SELECT *
FROM station_status
WHERE stationid IS NOT NULL AND polled_at IS NOT NULL
  AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
