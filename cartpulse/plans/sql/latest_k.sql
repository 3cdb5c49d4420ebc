SELECT product_id, max(event_time) AS last_seen,
       row_number() OVER (ORDER BY last_seen DESC, product_id)::INT AS rank
FROM log
WHERE email = 'showroom.kiosk@velmora.example'
GROUP BY product_id
QUALIFY rank <= 3
