WITH bought AS (
    SELECT DISTINCT week_start, email, product_id
    FROM dated JOIN products USING (product_id)
    WHERE action = 'purchase' AND email IS NOT NULL
), buyers AS (
    SELECT DISTINCT week_start, email FROM bought
), trending AS (
    SELECT weeks.week_start, product_id
    FROM (SELECT DISTINCT week_start FROM buyers) weeks
    JOIN dated ON dated.week_start < weeks.week_start
    JOIN products USING (product_id)
    GROUP BY weeks.week_start, product_id
    QUALIFY row_number() OVER (
        PARTITION BY weeks.week_start ORDER BY count(*) DESC, product_id
    ) <= 3
), recent AS (
    SELECT buyers.week_start, buyers.email, product_id
    FROM buyers
    JOIN dated ON dated.email = buyers.email AND dated.week_start < buyers.week_start
    GROUP BY buyers.week_start, buyers.email, product_id
    QUALIFY row_number() OVER (
        PARTITION BY buyers.week_start, buyers.email ORDER BY max(event_time) DESC, product_id
    ) <= 3
), shown AS (
    SELECT week_start, email, product_id, 'trending' AS section
    FROM buyers JOIN trending USING (week_start)
    UNION ALL
    SELECT week_start, email, product_id, 'recent' FROM recent JOIN products USING (product_id)
)
SELECT week_start, section, count(DISTINCT email) AS buyer_count,
       count(DISTINCT shown.email) AS served_count, count(DISTINCT bought.email) AS hit_count,
       hit_count / buyer_count AS hit_rate
FROM (SELECT *, unnest(['trending', 'recent']) AS section FROM buyers)
LEFT JOIN shown USING (week_start, email, section)
LEFT JOIN bought USING (week_start, email, product_id)
GROUP BY week_start, section
