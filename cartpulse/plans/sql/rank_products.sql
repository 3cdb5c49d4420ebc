SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS rank, product_id,
       count(*) AS event_count
FROM log
GROUP BY product_id
