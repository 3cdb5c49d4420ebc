SELECT product_id, 'not_in_catalog' AS status, NULL AS name, count(*) AS event_count,
       count(DISTINCT email) AS user_count, max(event_time) AS last_seen
FROM log ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
UNION ALL
SELECT product_id, 'no_events', name, 0, 0, NULL FROM products ANTI JOIN log USING (product_id)
