SELECT json_object(
    'action', action,
    'productId', product_id,
    'email', email,
    'timestamp', floor(epoch_us(event_time) / 1000000)::BIGINT
)::VARCHAR AS value
FROM tracking_log
