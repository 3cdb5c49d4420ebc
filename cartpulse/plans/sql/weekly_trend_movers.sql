WITH counts AS (
    SELECT week_start, product_id, count(*) AS events
    FROM dated JOIN products USING (product_id)
    GROUP BY ALL
), changes AS (
    SELECT week_start, product_id, coalesce(counts.events, 0) AS event_count,
           coalesce(earlier.events, 0) AS previous_count, event_count - previous_count AS change
    FROM counts
    FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM counts) earlier
        USING (week_start, product_id)
)
SELECT week_start, CASE WHEN change > 0 THEN 'up' ELSE 'down' END AS direction,
       row_number() OVER (
           PARTITION BY week_start, direction ORDER BY abs(change) DESC, product_id
       )::INT AS rank,
       product_id, event_count, previous_count, change
FROM changes
WHERE change <> 0
  AND week_start IN (SELECT week_start FROM counts)
  AND week_start - 7 IN (SELECT week_start FROM counts)
QUALIFY rank <= 10
