SELECT product_id, sum(copies)::BIGINT AS event_count, count(*) AS distinct_count,
       event_count - distinct_count AS surplus_count, max(copies) AS max_copies
FROM (SELECT *, count(*) AS copies FROM log GROUP BY ALL)
GROUP BY product_id
HAVING max_copies > 1
