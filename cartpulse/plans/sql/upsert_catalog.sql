WITH latest AS (
    SELECT product_id, name, description, price, image_url
    FROM valid_product_lines
    QUALIFY line_id = max(line_id) OVER (PARTITION BY product_id)
), changed AS (
    FROM latest EXCEPT FROM products
)
SELECT *, CASE WHEN product_id IN (SELECT product_id FROM products)
               THEN 'updated' ELSE 'inserted' END AS change
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM products ANTI JOIN changed USING (product_id)
