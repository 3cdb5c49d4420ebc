SELECT product_id, count(*) AS event_count, name, description, price, image_url
FROM log JOIN products USING (product_id)
GROUP BY ALL
