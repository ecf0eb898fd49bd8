WITH long_enough AS (SELECT * FROM trips WHERE coalesce(tripduration >= 60, true)),
blanked AS (
    SELECT * REPLACE (if(tripduration >= 60 AND birthyear <= 1900, NULL, birthyear) AS birthyear)
    FROM long_enough
)
SELECT * REPLACE (if(birthyear IS NULL AND gender != 0, 0, gender) AS gender) FROM blanked
