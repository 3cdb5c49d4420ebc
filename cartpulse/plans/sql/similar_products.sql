WITH audiences AS (
    SELECT email, product_id, count(*) OVER (PARTITION BY product_id) AS size
    FROM log JOIN products USING (product_id)
    WHERE action = 'add_to_cart' AND email IS NOT NULL
    GROUP BY email, product_id
), candidates AS (
    SELECT a.product_id, b.product_id AS similar_id, count(*) AS shared_count,
           shared_count / (a.size + b.size - shared_count) AS similarity
    FROM audiences a JOIN audiences b USING (email)
    WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.size, b.size
    HAVING shared_count >= 2
)
SELECT product_id,
       row_number() OVER (
           PARTITION BY product_id ORDER BY similarity DESC, similar_id
       )::INT AS rank,
       similar_id, shared_count, similarity
FROM candidates
QUALIFY rank <= 3
