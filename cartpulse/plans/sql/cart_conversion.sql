SELECT added.product_id, name, count(DISTINCT added.email) AS adder_count,
       count(DISTINCT log.email) AS buyer_count, buyer_count / adder_count AS conversion_rate
FROM (SELECT email, product_id, min(event_time) AS first_added FROM additions GROUP BY ALL) added
JOIN products USING (product_id)
LEFT JOIN log
       ON log.email = added.email AND log.product_id = added.product_id AND action = 'purchase'
      AND event_time >= first_added
GROUP BY added.product_id, name
