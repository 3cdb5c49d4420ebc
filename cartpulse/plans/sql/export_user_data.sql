SELECT email,
       row_number() OVER (PARTITION BY email ORDER BY event_time, product_id, action)::INT AS seq,
       event_time, product_id, action, name
FROM log LEFT JOIN products USING (product_id)
WHERE email IN (SELECT lower(email) FROM privacy_requests WHERE kind = 'export')
