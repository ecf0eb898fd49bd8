-- Every listed element with its converted fields, and whether one of them failed.
WITH elements AS (
    SELECT doc_id, load_period, parsed ->> '$.area' AS area,
           unnest(elements) AS element, generate_subscripts(elements, 1) AS element_no
    FROM {{station_listings}}
),
found AS (
    SELECT *,
           json_extract(element, [
               '$.extra.last_updated', '$.extra.renting', '$.extra.returning', '$.empty_slots',
               '$.free_bikes', '$.extra.ebikes', '$.latitude', '$.longitude'
           ]) AS numbers,
           regexp_extract(
               element ->> '$.timestamp',
               '^(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d\.\d{6})(?:Z|([+-])(\d\d):?(\d\d))$',
               ['day', 'time', 'sign', 'hours', 'minutes']
           ) AS clock
    FROM elements
),
converted AS (
    SELECT *,
           [if(json_type(v) IN ('BIGINT', 'UBIGINT'), try_cast(v ->> '$' AS BIGINT), NULL)
            FOR v IN numbers] AS wholes,
           [if(json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(v ->> '$' AS DOUBLE), NULL)
            FOR v IN numbers] AS fractions,
           [(v ->> '$') IS NOT NULL FOR v IN numbers] AS given,
           try_cast(clock.day || ' ' || clock.time AS TIMESTAMP) - to_minutes(coalesce(
               60 * try_cast(clock.sign || clock.hours AS INTEGER)
                   + try_cast(clock.sign || clock.minutes AS INTEGER), 0)) AS polled_at
    FROM found
),
typed AS (
    SELECT doc_id, load_period, area, element_no, element, given, polled_at,
           wholes[1] AS reported,
           element ->> '$.extra.address' AS address,
           try_cast(wholes[2] AS INTEGER) AS renting,
           try_cast(wholes[3] AS INTEGER) AS "returning",
           element ->> '$.extra.uid' AS uid,
           try_cast(wholes[4] AS INTEGER) AS empty_slots,
           try_cast(wholes[5] AS INTEGER) AS free_bikes,
           try_cast(wholes[6] AS INTEGER) AS ebikes,
           element ->> '$.id' AS id,
           fractions[7] AS latitude,
           fractions[8] AS longitude,
           element ->> '$.name' AS name
    FROM converted
)
SELECT *,
       coalesce(json_type(element), 'NULL') NOT IN ('OBJECT', 'NULL')
           OR coalesce(json_type(element, '$.extra'), 'NULL') NOT IN ('OBJECT', 'NULL')
           OR coalesce(given[1] AND reported IS NULL
                       OR given[2] AND renting IS NULL
                       OR given[3] AND "returning" IS NULL
                       OR given[4] AND empty_slots IS NULL
                       OR given[5] AND free_bikes IS NULL
                       OR given[7] AND latitude IS NULL
                       OR given[8] AND longitude IS NULL, false)
           OR (element ->> '$.timestamp') IS NOT NULL AND polled_at IS NULL AS is_bad
FROM typed
