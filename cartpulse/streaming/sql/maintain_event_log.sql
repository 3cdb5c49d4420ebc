WITH erased AS (
    SELECT lower(email) FROM privacy_requests WHERE kind = 'erase' AND email IS NOT NULL
), history AS (
    SELECT event_time, product_id, CASE WHEN email NOT IN (FROM erased) THEN email END AS email,
           coalesce(event_time < '2024-12-01', false) AS is_expired
    FROM (FROM log UNION ALL BY NAME FROM decoded)
)
SELECT 'log' AS store, email, product_id, count(*) AS event_count, max(event_time) AS last_seen
FROM history
WHERE NOT is_expired
GROUP BY email, product_id
UNION ALL
SELECT 'archive', NULL, product_id, count(*), NULL FROM history WHERE is_expired GROUP BY product_id
