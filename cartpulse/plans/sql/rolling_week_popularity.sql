WITH counts AS (
    SELECT product_id, event_day, count(*) AS events FROM dated GROUP BY ALL
)
SELECT today.product_id, today.event_day, today.events AS day_count,
       sum(past.events) FILTER (past.event_day > today.event_day - 7)::BIGINT AS week_count,
       sum(past.events)::BIGINT AS total_count
FROM counts today
JOIN counts past ON past.product_id = today.product_id AND past.event_day <= today.event_day
GROUP BY today.product_id, today.event_day, today.events
