WITH trending AS (
    SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS rank
    FROM log JOIN products USING (product_id)
    GROUP BY product_id
    QUALIFY rank <= 3
), slots AS (
    SELECT email, 'trending' AS section,
           unnest((SELECT list({rank: rank, product_id: product_id}) FROM trending),
                  recursive := true)
    FROM (FROM accounts UNION ALL SELECT NULL)
    UNION ALL
    SELECT email, 'recent',
           row_number() OVER (PARTITION BY email ORDER BY max(event_time) DESC, product_id) AS rank,
           product_id
    FROM log JOIN accounts USING (email)
    GROUP BY email, product_id
    QUALIFY rank <= 3
)
SELECT email, section, rank::INT AS rank, product_id, name, '$' || price AS price_label, image_url
FROM slots JOIN products USING (product_id)
