WITH bound AS (
    SELECT file_id, line_no,
           list_transform(fields, lambda f, place: CASE
               WHEN place IN (5, 9, 13) THEN f
               WHEN f IN ('null', '\N') THEN NULL
               WHEN place IN (1, 4, 8, 12, 14, 15) THEN regexp_replace(f, '\.0$', '')
               ELSE f
           END) AS fields
    FROM {{csv_trips}}
    WHERE is_bad
),
converted AS (
    SELECT * REPLACE (list_transform(fields, lambda f, place: CASE
        WHEN regexp_full_match(f, '\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d)?')
            THEN try_strptime(f, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'])
        WHEN regexp_full_match(f, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(f, '%Y-%m-%d %H:%M:%S')
        ELSE moments[place]
    END) AS moments)
    FROM {{csv_conversions}}
),
replayed AS (SELECT *, len(fields) = 15 AND len(failed) = 0 AS is_good FROM {{typed_trips}})
SELECT file_id, line_no, 'recovered' AS outcome, unnest(trip) FROM replayed WHERE is_good
UNION ALL BY NAME
SELECT file_id, line_no, 'still_bad' AS outcome FROM replayed WHERE NOT is_good
