SELECT event_time::DATE AS event_day, count(*) AS row_count, count(DISTINCT email) AS user_count,
       count(DISTINCT product_id) AS product_count, min(event_time) AS first_time,
       max(event_time) AS last_time
FROM log
GROUP BY event_day
