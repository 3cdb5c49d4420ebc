SELECT date_trunc('hour', broker_time) AS hour_start, count(*) AS message_count,
       count(*) FILTER (is_corrupt) AS corrupt_count,
       count(*) - count(decoded.email) AS anonymous_count,
       count(decoded.email) - count(accounts.email) AS unknown_user_count,
       count(*) - count(decoded.product_id) AS no_product_count,
       count(decoded.product_id) - count(products.product_id) AS unknown_product_count,
       count(*) FILTER (event_time < broker_time - INTERVAL 1 HOUR) AS late_count
FROM decoded
LEFT JOIN accounts USING (email)
LEFT JOIN products USING (product_id)
GROUP BY hour_start
