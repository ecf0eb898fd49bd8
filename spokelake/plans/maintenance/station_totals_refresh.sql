SELECT startstationid AS stationid, gender, count(*) AS n_rows,
       sum(tripduration)::BIGINT AS sum_duration, count(tripduration) AS n_duration,
       sum(birthyear)::BIGINT AS sum_birthyear, count(birthyear) AS n_birthyear
FROM {{trip_row_changes}}
WHERE entry = 'current'
GROUP BY ALL
