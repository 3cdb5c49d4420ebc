SELECT json_object(
    'action', action,
    'productId', product_id,
    'email', email,
    'timestamp', floor(epoch_us(received_at) / 1000000)::BIGINT
)::VARCHAR AS value
FROM track_requests
