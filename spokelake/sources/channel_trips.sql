-- The records of both trip channels.
SELECT 'csv' AS channel, * FROM {{csv_trips}}
UNION ALL BY NAME
SELECT 'json' AS channel, * FROM {{json_trips}}
