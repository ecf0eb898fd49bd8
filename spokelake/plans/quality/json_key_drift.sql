WITH elements AS (
    SELECT doc_id, load_period, unnest(elements) AS element FROM {{station_listings}}
),
objects AS (
    SELECT doc_id, load_period, '' AS prefix, element AS object FROM elements
    UNION ALL
    SELECT doc_id, load_period, 'extra.', element -> '$.extra' FROM elements
),
entries AS (
    SELECT doc_id, load_period, prefix || key AS path,
           json_type(object, '$."' || key || '"') AS json_kind
    FROM (SELECT *, unnest(json_keys(object)) AS key FROM objects
          WHERE json_type(object) = 'OBJECT')
),
declared_fields AS (
    SELECT unnest(json_extract(body, '$.fields[0].type.elementType.fields[*]')) AS field
    FROM schema_files
    WHERE schema_name = 'station_v1.json'
),
declared_paths AS (
    SELECT field ->> 'name' AS path FROM declared_fields
    UNION ALL
    SELECT (field ->> 'name') || '.' || unnest(field ->> '$.type.fields[*].name')
    FROM declared_fields
)
SELECT load_period, path,
       CASE WHEN json_kind = 'VARCHAR' THEN 'string'
            WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_kind) END AS kind,
       count(*) AS occurrences, count(DISTINCT doc_id) AS doc_count,
       bool_or(path IN (SELECT path FROM declared_paths)) AS declared
FROM entries
GROUP BY ALL
