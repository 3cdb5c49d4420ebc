SELECT DISTINCT attempt_id, attempted_at AT TIME ZONE 'UTC' AS attempted_at, lower(email) AS email
FROM login_attempts
WHERE lower(login_attempts.email) IN (FROM accounts)
