SELECT event_time, product_id, email, action,
       count(*) FILTER (side = 'request') AS request_count,
       count(*) FILTER (side = 'message') AS message_count,
       request_count - message_count AS missing_count
FROM (
    SELECT event_time, product_id, email, action, 'message' AS side FROM decoded
    UNION ALL
    SELECT date_trunc('second', received_at AT TIME ZONE 'UTC'), product_id, lower(email), action,
           'request'
    FROM track_requests
)
GROUP BY event_time, product_id, email, action
HAVING missing_count > 0
