WITH datasets AS {{product_run}}
SELECT 1 AS attempt, dataset, 'failed' AS outcome, row_count
FROM datasets
WHERE dataset LIKE 'tripdata%'
UNION ALL
SELECT 2, dataset, 'succeeded', row_count FROM datasets
