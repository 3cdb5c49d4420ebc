SELECT event_time, product_id, email, action,
       CASE WHEN email IS NULL OR email IN (FROM accounts) THEN 'log' ELSE 'reject' END
           AS destination
FROM decoded
