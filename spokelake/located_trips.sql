-- The trips, with whether both positions are valid.
SELECT *,
       coalesce(
           abs(startstationlatitude) <= 90 AND abs(startstationlongitude) <= 180
           AND (startstationlatitude <> 0 OR startstationlongitude <> 0)
           AND abs(endstationlatitude) <= 90 AND abs(endstationlongitude) <= 180
           AND (endstationlatitude <> 0 OR endstationlongitude <> 0),
           false) AS is_located
FROM trips
