-- Every CSV line with its fields: trimmed, unquoted, and null where they mean null.
SELECT *,
       trim(line, ' ' || chr(9)) = '' AS is_blank,
       [CASE WHEN f IN ('', 'NULL', '"NULL"') THEN NULL WHEN f LIKE '"%"' THEN f[2:-2] ELSE f END
        FOR f IN written] AS fields
FROM (
    SELECT *,
           [trim(f, ' ' || chr(9))
            FOR f IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,])*)', 1)] AS written
    FROM trip_lines
)
