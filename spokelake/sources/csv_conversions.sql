-- The fields of the rows of "bound", converted to every type that they can have.
SELECT *,
       [if(regexp_full_match(f, '[+-]?\d+'), try_cast(f AS BIGINT), NULL)
        FOR f IN fields] AS wholes,
       [if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)'), try_cast(f AS DOUBLE), NULL)
        FOR f IN fields] AS fractions,
       [if(regexp_full_match(f, '\d\d?/\d\d?/\d\d \d\d?:\d\d'),
           try_strptime(regexp_replace(f, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M'), NULL)
        FOR f IN fields] AS moments,
       [if(regexp_full_match(f, '\d\d?/\d\d?/\d{4}'), try_strptime(f, '%m/%d/%Y')::DATE, NULL)
        FOR f IN fields] AS dates
FROM bound
