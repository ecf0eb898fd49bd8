WITH good AS (
    SELECT *, coalesce(json_extract_string(element, '$.extra.payment[*]'), []) AS payments
    FROM {{station_elements}}
    WHERE NOT is_bad
      AND NOT coalesce(given[6] AND ebikes IS NULL, false)
      AND coalesce(json_type(element, '$.extra.payment'), 'NULL') IN ('ARRAY', 'NULL')
)
SELECT doc_id, element_no::INTEGER AS element_no, place::INTEGER AS payment_no, area, id,
       polled_at, ebikes, payments[place] AS payment
FROM (SELECT *, unnest(range(least(len(payments), 1), len(payments) + 1)) AS place FROM good)
