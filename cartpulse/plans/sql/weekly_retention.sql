WITH cohorts AS (
    SELECT email, min(week_start) AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM dated
    WHERE email IS NOT NULL
    GROUP BY email
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS week_offset,
       count(DISTINCT email) AS active_count, cohort_size, active_count / cohort_size AS retention
FROM dated JOIN cohorts USING (email)
GROUP BY cohort_week, week_offset, cohort_size
