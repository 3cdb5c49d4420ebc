WITH ranked AS (
    SELECT product_id, count(log.product_id) AS event_count,
           row_number() OVER ranking AS rank, sum(event_count) OVER ranking AS so_far,
           sum(event_count) OVER () AS total
    FROM products LEFT JOIN log USING (product_id)
    GROUP BY product_id
    WINDOW ranking AS (ORDER BY event_count DESC, product_id)
)
SELECT product_id, rank::INT AS rank, event_count, so_far / nullif(total, 0) AS cumulative_share,
       CASE WHEN so_far - event_count < 0.80 * total THEN 'A'
            WHEN so_far - event_count < 0.95 * total THEN 'B'
            ELSE 'C' END AS tier
FROM ranked
