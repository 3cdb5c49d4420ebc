SELECT window_start,
       row_number() OVER (
           PARTITION BY window_start ORDER BY count(*) DESC, product_id
       )::INT AS rank,
       product_id, name, count(*) AS event_count
FROM (
    SELECT product_id,
           time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM timely
)
JOIN products USING (product_id)
GROUP BY window_start, product_id, name
QUALIFY rank <= 3
