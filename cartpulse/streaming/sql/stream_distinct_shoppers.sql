SELECT product_id, count(DISTINCT email) AS shopper_count
FROM decoded
WHERE action = 'add_to_cart' AND product_id IS NOT NULL AND email IS NOT NULL
GROUP BY product_id
