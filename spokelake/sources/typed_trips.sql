-- The trip columns of the rows of "converted", and the names of those that failed to convert.
SELECT *,
       list_filter(
           names,
           lambda name, place: fields[place] IS NOT NULL AND [
               tripduration IS NULL, starttime IS NULL, stoptime IS NULL,
               startstationid IS NULL, false,
               startstationlatitude IS NULL, startstationlongitude IS NULL,
               endstationid IS NULL, false, endstationlatitude IS NULL, endstationlongitude IS NULL,
               bikeid IS NULL, false, birthyear IS NULL, gender IS NULL
           ][place]
       ) AS failed,
       fields[16] IS NOT NULL AND billdate IS NULL AS billdate_failed,
       struct_pack(
           tripduration, starttime, stoptime, startstationid, startstationname,
           startstationlatitude, startstationlongitude, endstationid, endstationname,
           endstationlatitude, endstationlongitude, bikeid, usertype, birthyear, gender
       ) AS trip
FROM (
    SELECT *,
           {{trip_column_names}} AS names,
           try_cast(wholes[1] AS INTEGER) AS tripduration,
           moments[2] AS starttime,
           moments[3] AS stoptime,
           try_cast(wholes[4] AS INTEGER) AS startstationid,
           fields[5] AS startstationname,
           fractions[6] AS startstationlatitude,
           fractions[7] AS startstationlongitude,
           try_cast(wholes[8] AS INTEGER) AS endstationid,
           fields[9] AS endstationname,
           fractions[10] AS endstationlatitude,
           fractions[11] AS endstationlongitude,
           try_cast(wholes[12] AS INTEGER) AS bikeid,
           fields[13] AS usertype,
           try_cast(wholes[14] AS INTEGER) AS birthyear,
           try_cast(wholes[15] AS INTEGER) AS gender,
           dates[16] AS billdate
    FROM converted
)
