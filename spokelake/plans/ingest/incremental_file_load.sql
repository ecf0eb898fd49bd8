SELECT file_id,
       CASE WHEN arrived_at < TIMESTAMP '2023-08-01' THEN 1
            WHEN arrived_at < TIMESTAMP '2023-09-01' THEN 2
            ELSE 3 END AS run_no,
       good_rows, bad_rows
FROM {{csv_file_counts}}
