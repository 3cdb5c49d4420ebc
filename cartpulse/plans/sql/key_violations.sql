SELECT source_table, key_value,
       CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS violation,
       count(*) AS row_count
FROM (
    SELECT 'product_feed' AS source_table, product_id::VARCHAR AS key_value FROM product_feed
    UNION ALL
    SELECT 'user_feed', lower(email) FROM user_feed
)
GROUP BY source_table, key_value
HAVING key_value IS NULL OR row_count > 1
