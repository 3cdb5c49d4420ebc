SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS rank, product_id, name,
       price, count(*) AS add_count
FROM log JOIN products USING (product_id)
WHERE action = 'add_to_cart'
GROUP BY product_id, name, price
