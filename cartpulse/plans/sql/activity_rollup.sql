SELECT ['day_action', 'day', 'action', 'total'][1 + grouping(event_day, action)] AS level,
       event_day, action, count(*) AS event_count, count(*) - count(email) AS anonymous_count,
       count(DISTINCT email) AS user_count, count(DISTINCT product_id) AS product_count,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS catalog_value
FROM (SELECT *, event_time::DATE AS event_day FROM log)
LEFT JOIN products USING (product_id)
GROUP BY CUBE (event_day, action)
HAVING event_count > 0
