SELECT from_product, product_id AS to_product, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_product) AS probability
FROM (
    SELECT *, lag(product_id) OVER timeline AS from_product,
           lag(event_time) OVER timeline AS from_time
    FROM additions
    WINDOW timeline AS (PARTITION BY email ORDER BY event_time, product_id)
)
WHERE from_product <> product_id AND event_time <= from_time + INTERVAL 1800 SECOND
GROUP BY from_product, product_id
