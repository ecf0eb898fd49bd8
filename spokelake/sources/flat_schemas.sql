-- The schema files that describe a flat record, with the names and types of their data fields.
WITH parsed AS (
    SELECT schema_name, if(json_valid(body), body, NULL)::JSON AS declared FROM schema_files
)
SELECT schema_name, [f ->> 'name' FOR f IN data] AS keys, [f ->> 'type' FOR f IN data] AS kinds
FROM (
    SELECT schema_name,
           [f FOR f IN json_extract(declared, '$.fields[*]') IF (f ->> 'name') <> 'Corrupted']
               AS data
    FROM parsed
    WHERE (declared ->> 'type') = 'struct'
)
WHERE list_bool_and([json_type(f, '$.type') = 'VARCHAR' FOR f IN data])
