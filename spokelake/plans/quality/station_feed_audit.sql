SELECT doc_id, status, count(element_no) AS element_count,
       count(*) FILTER (is_bad) AS bad_elements,
       count(DISTINCT id) FILTER (NOT is_bad) AS distinct_ids,
       min(polled_at) FILTER (NOT is_bad) AS first_polled,
       max(polled_at) FILTER (NOT is_bad) AS last_polled
FROM {{station_listings}} LEFT JOIN {{station_elements}} USING (doc_id)
GROUP BY ALL
