SELECT *
FROM (SELECT email, product_id, max(event_time) AS last_added FROM additions GROUP BY ALL) added
WHERE NOT EXISTS (
    FROM log
    WHERE action = 'purchase' AND log.email = added.email AND log.product_id = added.product_id
      AND event_time >= last_added
)
