-- A row for either end of each trip.
SELECT true AS departs, startstationid AS stationid, startstationname AS name, starttime AS moment
FROM trips
UNION ALL
SELECT false, endstationid, endstationname, stoptime FROM trips
