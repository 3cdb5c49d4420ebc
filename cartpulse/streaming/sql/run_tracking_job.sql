SELECT product_id, count(*) AS event_count, count(*) FILTER (logged) AS logged_count,
       count(*) FILTER (NOT logged) AS rejected_count,
       max(event_time) FILTER (logged) AS last_logged
FROM (SELECT *, email IS NULL OR email IN (FROM accounts) AS logged FROM decoded)
GROUP BY product_id
