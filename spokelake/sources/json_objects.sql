-- One row per record of the JSON lines. Its object is null if the line is broken.
SELECT * EXCLUDE (parsed, objects), unnest(objects) AS object,
       unnest(range(len(objects))) AS record_no
FROM (
    SELECT *,
           CASE
               WHEN json_type(parsed) = 'OBJECT' THEN [parsed]
               WHEN json_type(parsed) = 'ARRAY'
                    AND len([kind FOR kind IN json_type(parsed, '$[*]') IF kind <> 'OBJECT']) = 0
                   THEN json_extract(parsed, '$[*]')
               ELSE [NULL]
           END AS objects
    FROM (SELECT *, if(json_valid(line), line, NULL)::JSON AS parsed FROM trip_json_lines)
    WHERE trim(line, ' ' || chr(9)) <> ''
)
