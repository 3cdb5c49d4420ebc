SELECT email, max(burst) AS peak_count,
       first(event_time ORDER BY burst DESC, event_time) AS peak_time, count(*) AS event_count
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY email ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING
    ) AS burst
    FROM dated
    WHERE email IS NOT NULL
)
GROUP BY email
HAVING peak_count >= 10
