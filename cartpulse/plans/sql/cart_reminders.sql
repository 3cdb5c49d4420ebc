SELECT email,
       row_number() OVER (PARTITION BY email ORDER BY last_added DESC, product_id)::INT AS rank,
       product_id, name, price, last_added,
       count(*) OVER (PARTITION BY email) AS open_count,
       sum(price) OVER (PARTITION BY email)::DECIMAL(20, 2) AS open_value
FROM (SELECT email, product_id, max(event_time) AS last_added FROM additions GROUP BY ALL) added
JOIN products USING (product_id)
JOIN accounts USING (email)
WHERE NOT EXISTS (
    FROM log
    WHERE action = 'purchase' AND log.email = added.email AND log.product_id = added.product_id
      AND event_time >= last_added
)
QUALIFY rank <= 3
