SELECT stationid,
       row_number() OVER (PARTITION BY stationid ORDER BY metres, other)::INTEGER AS neighbour_rank,
       other AS neighbour_id, metres
FROM {{station_distances}}
WHERE other <> stationid AND metres <= 1000
QUALIFY neighbour_rank <= 3
