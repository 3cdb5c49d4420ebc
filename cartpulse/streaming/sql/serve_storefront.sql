WITH seen AS (
    SELECT unnest(['before', 'after']) AS moment, event_time, product_id, email FROM log
    UNION ALL SELECT 'after', event_time, product_id, email FROM decoded
), ranked AS (
    SELECT moment, 'trending' AS section, product_id, count(*) AS event_count,
           row_number() OVER (PARTITION BY moment ORDER BY event_count DESC, product_id) AS rank
    FROM seen SEMI JOIN products USING (product_id)
    GROUP BY moment, product_id
    UNION ALL BY NAME
    SELECT moment, 'recent' AS section, product_id, max(event_time) AS last_seen,
           row_number() OVER (PARTITION BY moment ORDER BY last_seen DESC, product_id) AS rank
    FROM seen
    WHERE email = 'showroom.kiosk@velmora.example'
    GROUP BY moment, product_id
)
SELECT moment, section, rank::INT AS rank, product_id, name, description, price, image_url,
       event_count, last_seen
FROM ranked
JOIN products USING (product_id)
WHERE rank <= 3
