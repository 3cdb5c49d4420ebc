SELECT product_id, count(*) FILTER (event_time < '2024-12-01') AS archived_count,
       count(*) - archived_count AS kept_count, count(*) AS event_count,
       min(event_time) FILTER (event_time >= '2024-12-01') AS oldest_kept
FROM log
GROUP BY product_id
