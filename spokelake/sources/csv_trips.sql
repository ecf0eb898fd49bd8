-- The CSV records, and whether each is bad under the first and under the second trip schema.
WITH bound AS (SELECT * FROM {{csv_fields}} WHERE line_no <> 1 AND NOT is_blank),
     converted AS {{csv_conversions}}
SELECT *,
       len(fields) <> 15 OR len(failed) > 0 AS is_bad,
       len(fields) <> 16 OR len(failed) > 0 OR billdate_failed AS is_bad_v2
FROM {{typed_trips}}
