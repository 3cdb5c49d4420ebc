WITH fed AS (
    SELECT lower(email)
    FROM (FROM user_feed UNION ALL FROM signup_feed)
    WHERE length(email) <= 100 AND length(password_hash) <= 255
), checked AS (
    SELECT *, email IS NULL OR email IN (FROM accounts) AS at_once FROM decoded
)
SELECT event_time, product_id, email, action,
       CASE WHEN at_once OR email IN (FROM fed) THEN 'log' ELSE 'reject' END AS destination,
       NOT at_once AND email IN (FROM fed) AS readmitted
FROM checked
