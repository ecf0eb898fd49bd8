WITH headers AS (SELECT * FROM {{csv_headers}} WHERE list_has_any(header, expected)),
bound AS (
    SELECT file_id, line_no, len(lines.fields) <> coalesce(len(header), 15) AS is_miscounted,
           if(header IS NULL, lines.fields,
              [lines.fields[list_position(header, n)] FOR n IN expected]) AS fields
    FROM {{csv_fields}} AS lines LEFT JOIN headers USING (file_id)
    WHERE NOT is_blank AND (line_no <> 1 OR header IS NULL)
),
converted AS {{csv_conversions}}
SELECT file_id, line_no, is_miscounted OR len(failed) > 0 AS is_bad, unnest(trip)
FROM {{typed_trips}}
