SELECT product_id, count(*) AS event_count FROM log GROUP BY product_id
