SELECT DISTINCT email, product_id, event_time AS added_at
FROM timely added
WHERE action = 'add_to_cart' AND email IS NOT NULL AND product_id IS NOT NULL
  AND event_time < (SELECT max(broker_time) FROM decoded) - INTERVAL 25 HOUR
  AND NOT EXISTS (
      FROM timely bought
      WHERE bought.action = 'purchase' AND bought.email = added.email
        AND bought.product_id = added.product_id
        AND bought.event_time BETWEEN added.event_time AND added.event_time + INTERVAL 24 HOUR
  )
