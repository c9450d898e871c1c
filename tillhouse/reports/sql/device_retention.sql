WITH active AS (
    SELECT mid, dt, min(dt) OVER (PARTITION BY mid) AS cohort_dt FROM ${page_views} WHERE is_entry
)
SELECT cohort_dt, (dt - cohort_dt)::INT AS day_offset, cohort_ct, count(DISTINCT mid) AS active_ct,
       active_ct / cohort_ct AS retention
FROM active
JOIN (SELECT cohort_dt, count(DISTINCT mid) AS cohort_ct FROM active GROUP BY ALL) USING (cohort_dt)
GROUP BY cohort_dt, day_offset, cohort_ct
