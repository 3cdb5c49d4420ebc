WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS basket_count FROM baskets
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count,
       a.basket_count AS count_a, b.basket_count AS count_b,
       pair_count * (SELECT count(DISTINCT (email, event_day)) FROM baskets) / (count_a * count_b)
           AS lift
FROM counted a JOIN counted b USING (email, event_day)
WHERE a.product_id < b.product_id
GROUP BY product_a, product_b, count_a, count_b
HAVING pair_count >= 2
