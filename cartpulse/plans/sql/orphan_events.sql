SELECT * FROM log ANTI JOIN accounts USING (email) WHERE email IS NOT NULL
