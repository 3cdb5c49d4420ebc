SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, term)::INT AS rank,
       term, count(*) AS event_count, count(DISTINCT product_id) AS product_count
FROM dated
JOIN (SELECT DISTINCT product_id, unnest(string_split(lower(name), ' ')) AS term FROM products)
    USING (product_id)
WHERE term <> ''
GROUP BY week_start, term
QUALIFY rank <= 20
