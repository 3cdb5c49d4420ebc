SELECT lower(email) AS email, min(line_id) AS line_id
FROM user_feed
WHERE length(user_feed.email) <= 100 AND length(password_hash) <= 255
GROUP BY 1
