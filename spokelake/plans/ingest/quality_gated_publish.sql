SELECT file_id,
       CASE WHEN good_rows + bad_rows = 0 THEN 'empty'
            WHEN 20 * bad_rows > good_rows + bad_rows THEN 'held'
            ELSE 'published' END AS decision,
       if(decision = 'held', 0, good_rows) AS canonical_rows,
       if(decision = 'held', 0, bad_rows) AS error_rows,
       if(decision = 'held', good_rows + bad_rows, 0) AS held_rows
FROM {{csv_file_counts}}
