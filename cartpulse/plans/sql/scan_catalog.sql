SELECT product_id, name, description, price, image_url FROM products
