WITH headers AS (
    SELECT schema_name, any_value(header) AS header
    FROM trip_lines JOIN {{csv_headers}} USING (file_id)
    WHERE line_no = 1
    GROUP BY schema_name, line
    QUALIFY row_number() OVER (PARTITION BY schema_name ORDER BY count(*) DESC, line) = 1
), csv_values AS (
    WITH bound AS (
        SELECT * FROM {{csv_fields}} JOIN headers USING (schema_name)
        WHERE line_no <> 1 AND NOT is_blank AND len(fields) = len(header)
    )
    SELECT * FROM {{csv_conversions}}
), objects AS (
    SELECT schema_name, object FROM {{json_objects}} WHERE object IS NOT NULL
), json_headers AS (
    SELECT schema_name, list(key ORDER BY key) AS header
    FROM (
        SELECT schema_name, key
        FROM (SELECT schema_name, unnest(json_keys(object)) AS key FROM objects)
        JOIN (SELECT schema_name, count(*) AS total FROM objects GROUP BY ALL) USING (schema_name)
        GROUP BY schema_name, key, total
        HAVING 100 * count(*) >= 5 * total
    )
    GROUP BY ALL
), json_values AS (
    WITH bound AS (SELECT *, header AS keys FROM objects JOIN json_headers USING (schema_name))
    SELECT * FROM {{json_conversions}}
), names AS (
    SELECT channel, schema_name, unnest(range(1, len(header) + 1)) AS position,
           unnest(header) AS field_name
    FROM (SELECT 'csv' AS channel, * FROM headers UNION ALL SELECT 'json', * FROM json_headers)
), counts AS (
    SELECT channel, schema_name, position, field_name, count(fields[position]) AS value_count,
           [count(try_cast(wholes[position] AS INT)), count(wholes[position]),
            count(fractions[position]), count(moments[position]), count(dates[position])] AS fits
    FROM names LEFT JOIN (
        SELECT 'csv' AS channel, * FROM csv_values
        UNION ALL BY NAME
        SELECT 'json' AS channel, * FROM json_values
    ) USING (channel, schema_name)
    GROUP BY ALL
)
SELECT channel, schema_name, position::INT AS position, field_name,
       coalesce(['integer', 'long', 'double', 'timestamp', 'date'][first], 'string') AS field_type,
       value_count, coalesce(value_count - fits[first], 0) AS misfit_count
FROM (
    SELECT *, list_position([n > 0 AND 10 * n >= 9 * value_count FOR n IN fits], true) AS first
    FROM counts
)
