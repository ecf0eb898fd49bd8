-- The rows of "converted", with whether a field failed to convert to its type in "kinds".
SELECT *,
       list_bool_or(list_transform(kinds, lambda kind, place:
           fields[place] IS NOT NULL AND CASE kind
               WHEN 'integer' THEN try_cast(wholes[place] AS INTEGER) IS NULL
               WHEN 'long' THEN wholes[place] IS NULL
               WHEN 'double' THEN fractions[place] IS NULL
               WHEN 'timestamp' THEN moments[place] IS NULL
               WHEN 'date' THEN dates[place] IS NULL
               ELSE false
           END)) AS has_failure
FROM converted
