SELECT product_id, name, description, price, image_url, '$' || price AS price_label
FROM products
