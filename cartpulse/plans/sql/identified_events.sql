SELECT * FROM log WHERE email IS NOT NULL
