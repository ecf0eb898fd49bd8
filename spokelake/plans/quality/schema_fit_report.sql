WITH bound AS (SELECT * FROM {{csv_fields}} WHERE line_no <> 1 AND NOT is_blank),
converted AS (
    SELECT * FROM {{csv_conversions}},
                  (SELECT schema_name AS tried, kinds FROM {{flat_schemas}})
),
fits AS (
    SELECT file_id, schema_name, tried, count(*) AS records,
           count(*) FILTER (len(fields) = len(kinds) AND NOT has_failure) AS good
    FROM {{conversion_failures}}
    GROUP BY ALL
)
SELECT file_id, schema_name, max(records) AS record_count,
       max(good) FILTER (tried = schema_name) AS named_good_rows,
       first(tried ORDER BY good DESC, tried <> schema_name, tried) FILTER (good > 0)
           AS best_schema,
       max(good) AS best_good_rows
FROM fits
GROUP BY file_id, schema_name
