SELECT event_day,
       row_number() OVER (PARTITION BY event_day ORDER BY count(*) DESC, product_id)::INT AS rank,
       product_id, name, count(*) AS event_count,
       count(*) / sum(count(*)) OVER (PARTITION BY event_day) AS day_share
FROM dated JOIN products USING (product_id)
GROUP BY event_day, product_id, name
QUALIFY rank <= 3
