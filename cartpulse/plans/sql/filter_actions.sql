SELECT event_time AT TIME ZONE 'UTC' AS event_time, product_id, email, action
FROM tracking_log
WHERE action = 'add_to_cart'
