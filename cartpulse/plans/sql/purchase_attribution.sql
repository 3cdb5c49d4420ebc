SELECT bought.*, additions.event_time AS added_at,
       (epoch_us(purchased_at) - epoch_us(added_at)) // 1000000 AS seconds_in_cart
FROM (
    SELECT email, product_id, event_time AS purchased_at, count(*) AS purchase_count
    FROM dated
    WHERE action = 'purchase' AND email IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
) bought
ASOF LEFT JOIN additions
    ON additions.email = bought.email AND additions.product_id = bought.product_id
   AND purchased_at >= additions.event_time
