SELECT channel, delivered_at::DATE AS delivery_date, count(*) AS record_count,
       count(*) FILTER (is_bad) AS bad_count, bad_count / record_count AS bad_share,
       record_count >= 20 AND 20 * bad_count > record_count AS alert
FROM {{channel_trips}}
GROUP BY channel, delivery_date
