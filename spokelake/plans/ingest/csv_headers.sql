-- The names in each file's first line, beside the expected ones.
SELECT file_id, {{trip_column_names}} AS expected,
       [translate(if(f LIKE '"%"', f[2:-2], f),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ ' || chr(9), 'abcdefghijklmnopqrstuvwxyz')
        FOR f IN written] AS header
FROM {{csv_fields}}
WHERE line_no = 1
