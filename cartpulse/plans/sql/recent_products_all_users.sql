SELECT email, rank, product_id, name, description, price, image_url, last_seen
FROM (
    SELECT email, product_id, max(event_time) AS last_seen,
           row_number() OVER (PARTITION BY email ORDER BY last_seen DESC, product_id)::INT AS rank
    FROM log
    WHERE email IS NOT NULL
    GROUP BY email, product_id
)
JOIN products USING (product_id)
WHERE rank <= 3
