SELECT email, product_id, max(event_time) AS last_seen
FROM log
WHERE email IS NOT NULL
GROUP BY ALL
