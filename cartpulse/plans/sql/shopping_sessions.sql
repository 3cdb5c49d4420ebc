WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER timeline + INTERVAL 1800 SECOND AS opens
    FROM dated
    WHERE email IS NOT NULL
    WINDOW timeline AS (PARTITION BY email ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY email ORDER BY event_time) AS visit
    FROM marked
)
SELECT email, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count, count(DISTINCT product_id) AS product_count,
       count(*) FILTER (action = 'add_to_cart') AS add_count,
       count(*) FILTER (action = 'purchase') AS purchase_count
FROM numbered
GROUP BY email, visit
