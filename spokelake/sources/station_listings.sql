-- Every station document with its status and the elements that it lists.
SELECT *, if(status = 'ok', json_extract(parsed, '$.stations[*]'), []) AS elements
FROM (
    SELECT *,
           CASE
               WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'unparseable'
               WHEN coalesce(json_type(parsed, '$.stations'), 'NULL') = 'NULL' THEN 'no_stations'
               WHEN json_type(parsed, '$.stations') <> 'ARRAY' THEN 'not_array'
               WHEN json_array_length(parsed, '$.stations') = 0 THEN 'no_stations'
               ELSE 'ok'
           END AS status
    FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS parsed FROM station_docs)
)
