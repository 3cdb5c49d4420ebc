WITH counts AS (
    SELECT event_day AS counted_on, product_id, name, count(*) AS events
    FROM dated JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT event_day,
       row_number() OVER (
           PARTITION BY event_day ORDER BY sum(events) DESC, product_id
       )::INT AS rank,
       product_id, name, sum(events)::BIGINT AS total_count
FROM (SELECT DISTINCT counted_on AS event_day FROM counts)
JOIN counts ON counted_on <= event_day
GROUP BY event_day, product_id, name
QUALIFY rank <= 3
