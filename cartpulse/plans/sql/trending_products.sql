SELECT row_number() OVER (ORDER BY event_count DESC, product_id)::INT AS rank,
       product_id, name, description, price, image_url, event_count
FROM (SELECT product_id, count(*) AS event_count FROM log GROUP BY product_id)
JOIN products USING (product_id)
QUALIFY rank <= 3
