WITH blanked AS (
    SELECT if(birthyear <= 1900, 1, 0) AS change_no,
           * REPLACE (if(birthyear <= 1900, NULL, birthyear) AS birthyear)
    FROM trips
)
SELECT 'current' AS entry, * FROM blanked
UNION ALL SELECT 'inserted', * FROM blanked
    WHERE tripduration < 60 OR (birthyear IS NULL AND gender != 0)
UNION ALL SELECT 'deleted', * REPLACE (3 AS change_no, 0 AS gender) FROM blanked
    WHERE coalesce(tripduration >= 60, true) AND birthyear IS NULL AND gender != 0
