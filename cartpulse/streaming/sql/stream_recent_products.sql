SELECT email,
       row_number() OVER (
           PARTITION BY email ORDER BY max(event_time) DESC, product_id
       )::INT AS rank,
       product_id, max(event_time) AS last_seen
FROM (FROM log UNION ALL SELECT event_time, product_id, email, action FROM decoded)
WHERE email IS NOT NULL
GROUP BY email, product_id
QUALIFY rank <= 3
