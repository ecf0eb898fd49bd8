WITH usable AS {{flat_schemas}},
converted AS (
    (WITH bound AS (SELECT * FROM {{csv_fields}} JOIN usable USING (schema_name)
                    WHERE line_no <> 1 AND NOT is_blank)
     SELECT 'csv' AS channel, len(fields) <> len(keys) AS is_broken, * FROM {{csv_conversions}})
    UNION ALL BY NAME
    (WITH bound AS (SELECT * FROM {{json_objects}} JOIN usable USING (schema_name))
     SELECT 'json' AS channel, object IS NULL AS is_broken, * FROM {{json_conversions}})
),
records AS (
    SELECT channel, file_id, schema_name, len(keys) - list_count(fields) AS nulls,
           is_broken OR has_failure AS is_bad
    FROM {{conversion_failures}}
),
files AS (
    SELECT 'csv' AS channel, file_id, schema_name FROM trip_lines
    UNION
    SELECT 'json', file_id, schema_name FROM trip_json_lines
),
counts AS (
    SELECT channel, file_id, schema_name,
           count(*) FILTER (NOT is_bad) AS good, count(*) FILTER (is_bad) AS bad,
           coalesce(sum(nulls) FILTER (NOT is_bad), 0)::BIGINT AS nulls
    FROM files LEFT JOIN records USING (channel, file_id, schema_name)
    GROUP BY ALL
)
SELECT channel, file_id, schema_name,
       CASE WHEN keys IS NOT NULL THEN 'loaded'
            WHEN schema_name IN (SELECT schema_name FROM schema_files) THEN 'invalid_schema'
            ELSE 'no_schema' END AS status,
       len(keys)::INTEGER AS field_count,
       if(keys IS NULL, NULL, good) AS good_rows,
       if(keys IS NULL, NULL, bad) AS bad_rows,
       if(keys IS NULL, NULL, nulls) AS null_values
FROM counts LEFT JOIN usable USING (schema_name)
