-- The JSON records, and whether each is bad under the first and under the second trip schema.
WITH bound AS (SELECT *, list_append({{trip_column_names}}, 'billdate') AS keys
               FROM {{json_objects}}),
     converted AS {{json_conversions}}
SELECT *,
       object IS NULL OR len(failed) > 0 AS is_bad,
       object IS NULL OR len(failed) > 0 OR billdate_failed AS is_bad_v2
FROM {{typed_trips}}
