-- The values under the "keys" of each row of "bound", converted to every type that they can have.
SELECT *,
       [v ->> '$' FOR v IN found] AS fields,
       [if(json_type(v) IN ('BIGINT', 'UBIGINT'), try_cast(v ->> '$' AS BIGINT), NULL)
        FOR v IN found] AS wholes,
       [if(json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(v ->> '$' AS DOUBLE), NULL)
        FOR v IN found] AS fractions,
       [if(regexp_full_match(v ->> '$', '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):\d\d:\d\d [AP]M'),
           try_strptime(v ->> '$', '%m/%d/%Y %I:%M:%S %p'), NULL)
        FOR v IN found] AS moments,
       [if(regexp_full_match(v ->> '$', '\d\d?/\d\d?/\d\d'),
           try_strptime(regexp_replace(v ->> '$', '/(\d\d)$', '/20\1'), '%m/%d/%Y')::DATE, NULL)
        FOR v IN found] AS dates
FROM (SELECT *, [json_extract(object, '$."' || key || '"') FOR key IN keys] AS found FROM bound)
