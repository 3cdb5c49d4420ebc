SELECT event_time AT TIME ZONE 'UTC' AS event_time, product_id,
       CASE WHEN erased IS NULL THEN email END AS email, action
FROM tracking_log
LEFT JOIN (SELECT DISTINCT lower(email) AS erased FROM privacy_requests WHERE kind = 'erase')
       ON lower(email) = erased
