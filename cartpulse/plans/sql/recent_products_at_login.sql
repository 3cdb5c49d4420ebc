SELECT *
FROM (
    SELECT attempt_id, log.email,
           row_number() OVER (
               PARTITION BY attempt_id ORDER BY max(event_time) DESC, product_id
           )::INT AS rank,
           product_id, max(event_time) AS last_seen
    FROM (SELECT DISTINCT * FROM login_attempts) attempts
    JOIN log
      ON log.email = lower(attempts.email) AND event_time < attempted_at AT TIME ZONE 'UTC'
    GROUP BY attempt_id, log.email, product_id
)
SEMI JOIN products USING (product_id)
WHERE rank <= 3
