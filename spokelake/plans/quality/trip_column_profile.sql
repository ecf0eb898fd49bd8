WITH cells AS (
    SELECT load_period, column_name, amount::VARCHAR AS content, amount::DOUBLE AS measure
    FROM trips UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
        tripduration, startstationid, endstationid, bikeid, birthyear, gender))
    UNION ALL
    SELECT load_period, column_name, if(angle = 0, '0', angle::VARCHAR),
           if(isnan(angle), NULL, angle)
    FROM trips UNPIVOT INCLUDE NULLS (angle FOR column_name IN (
        startstationlatitude, startstationlongitude, endstationlatitude, endstationlongitude))
    UNION ALL
    SELECT load_period, column_name, moment::VARCHAR, epoch(moment)
    FROM trips UNPIVOT INCLUDE NULLS (moment FOR column_name IN (starttime, stoptime))
    UNION ALL
    SELECT load_period, column_name, words, length(words)
    FROM trips UNPIVOT INCLUDE NULLS (words FOR column_name IN (
        startstationname, endstationname, usertype))
)
SELECT load_period, column_name, count(*) AS row_count, count(*) - count(content) AS null_count,
       count(DISTINCT content) AS distinct_count, min(measure) AS min_value,
       max(measure) AS max_value
FROM cells
GROUP BY ALL
