SELECT product_id, name, count(*) AS event_count,
       sum(pow(0.5, (epoch(TIMESTAMP '2025-01-13') - epoch(event_time)) / 604800)) AS score
FROM log JOIN products USING (product_id)
WHERE event_time <= '2025-01-13'
GROUP BY ALL
