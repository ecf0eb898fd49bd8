WITH published AS (SELECT 0 AS change_no, * FROM trips),
blanked AS (
    SELECT * REPLACE (if(birthyear <= 1900, 1, 0) AS change_no,
                      if(birthyear <= 1900, NULL, birthyear) AS birthyear)
    FROM published
), long_enough AS (SELECT * FROM blanked WHERE coalesce(tripduration >= 60, true)),
corrected AS (
    SELECT * REPLACE (if(birthyear IS NULL AND gender != 0, 3, change_no) AS change_no,
                      if(birthyear IS NULL AND gender != 0, 0, gender) AS gender)
    FROM long_enough
)
SELECT 'current' AS entry, * FROM corrected
UNION ALL SELECT 'before', * REPLACE (1 AS change_no) FROM published WHERE birthyear <= 1900
UNION ALL SELECT 'after', * FROM blanked WHERE change_no = 1
UNION ALL SELECT 'deleted', * REPLACE (2 AS change_no) FROM blanked WHERE tripduration < 60
UNION ALL SELECT 'before', * REPLACE (3 AS change_no) FROM long_enough
    WHERE birthyear IS NULL AND gender != 0
UNION ALL SELECT 'after', * FROM corrected WHERE change_no = 3
