WITH counts AS (
    SELECT product_id, event_day, count(*) AS day_count
    FROM dated
    WHERE product_id IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT event_day
    FROM (SELECT DISTINCT event_day FROM counts)
    QUALIFY lag(event_day, 7) OVER (ORDER BY event_day) = event_day - 7
)
SELECT today.product_id, today.event_day, today.day_count,
       coalesce(sum(past.day_count), 0)::BIGINT AS prior_count,
       7 * today.day_count / nullif(prior_count, 0) AS ratio
FROM counts today
SEMI JOIN judged USING (event_day)
LEFT JOIN counts past
       ON past.product_id = today.product_id AND today.event_day - past.event_day BETWEEN 1 AND 7
GROUP BY today.product_id, today.event_day, today.day_count
HAVING today.day_count >= 10 AND 7 * today.day_count >= 3 * prior_count
