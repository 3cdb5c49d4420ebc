WITH viewed AS (
    SELECT email, product_id, min(event_time) AS viewed_at, min(week_start) AS week_start
    FROM dated
    WHERE action = 'view' AND email IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
), added AS (
    SELECT email, product_id, min(event_time) AS added_at
    FROM viewed JOIN additions USING (email, product_id)
    WHERE event_time >= viewed_at
    GROUP BY ALL
), bought AS (
    SELECT email, product_id, min(event_time) AS bought_at
    FROM added JOIN log USING (email, product_id)
    WHERE action = 'purchase' AND event_time >= added_at
    GROUP BY ALL
)
SELECT week_start, count(*) AS viewed_count, count(added_at) AS added_count,
       count(bought_at) AS bought_count, added_count / viewed_count AS add_rate,
       bought_count / nullif(added_count, 0) AS buy_rate
FROM viewed
LEFT JOIN added USING (email, product_id)
LEFT JOIN bought USING (email, product_id)
GROUP BY week_start
