SELECT date_trunc('hour', event_time) AS hour_start, product_id, count(*) AS event_count
FROM timely
GROUP BY ALL
