WITH cells AS (
    SELECT load_period, unnest({{trip_column_names}}) AS column_name, unnest(written) AS trimmed,
           unnest(regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,])*)', 1)) AS untrimmed
    FROM {{csv_fields}}
    WHERE line_no <> 1 AND len(fields) = 15
)
SELECT load_period, column_name, count(*) AS field_count,
       count(*) FILTER (trimmed <> untrimmed) AS padded,
       count(*) FILTER (trimmed LIKE '"%') AS quoted,
       count(*) FILTER (trimmed IN ('NULL', '"NULL"')) AS null_tokens,
       count(*) FILTER (trimmed = '') AS empty
FROM cells
GROUP BY ALL
