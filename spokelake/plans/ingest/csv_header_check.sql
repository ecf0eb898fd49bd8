SELECT file_id,
       CASE WHEN header = expected THEN 'match'
            WHEN list_sort(header) = list_sort(expected) THEN 'reordered'
            WHEN NOT list_has_any(header, expected) THEN 'no_header'
            ELSE 'different' END AS verdict,
       len(header)::INTEGER AS field_count,
       coalesce(array_to_string([n FOR n IN expected IF NOT list_contains(header, n)], ','), '')
           AS missing_columns,
       coalesce(array_to_string([n FOR n IN header IF NOT list_contains(expected, n)], ','), '')
           AS extra_columns
FROM {{csv_headers}}
