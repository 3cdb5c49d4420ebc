WITH texts (source_table, line_id, column_name, value, required, max_length) AS (
    SELECT 'product_feed', line_id, 'name', name, true, 30 FROM product_feed
    UNION ALL
    SELECT 'product_feed', line_id, 'description', description, false, 5000 FROM product_feed
    UNION ALL
    SELECT 'product_feed', line_id, 'image_url', image_url, false, 255 FROM product_feed
    UNION ALL
    SELECT 'product_feed', line_id, 'price', price, true, NULL FROM product_feed
    UNION ALL
    SELECT 'user_feed', line_id, 'email', email, false, 100 FROM user_feed
    UNION ALL
    SELECT 'user_feed', line_id, 'password_hash', password_hash, true, 255 FROM user_feed
)
SELECT source_table, line_id, column_name,
       CASE WHEN value IS NULL THEN 'null' ELSE 'too_long' END AS violation
FROM texts
WHERE (required AND value IS NULL) OR length(value) > max_length
UNION ALL
SELECT 'product_feed', line_id, 'price',
       CASE WHEN is_number THEN 'out_of_range' ELSE 'not_a_number' END
FROM priced_lines
WHERE price IS NOT NULL AND NOT fits
