SELECT event_time, product_id, email, action FROM decoded
