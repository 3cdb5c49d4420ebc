SELECT product_id, name, description, price, image_url
FROM valid_product_lines
QUALIFY line_id = min(line_id) OVER (PARTITION BY product_id)
