WITH aged AS (
    SELECT l.*, u.gender, l.dt - as_birthday(u.birthday) AS days_old
    FROM ${classified_lines} l LEFT JOIN dim_user_info u ON u.id = l.user_id
)
SELECT category3_id, gender,
       CASE WHEN days_old >= 50 * 365 THEN '50_plus' WHEN days_old >= 35 * 365 THEN '35_49'
            WHEN days_old >= 25 * 365 THEN '25_34' WHEN days_old >= 0 THEN 'under_25'
            ELSE 'unknown' END AS age_band,
       count(DISTINCT user_id) AS buyer_ct, count(DISTINCT order_id) AS order_ct,
       coalesce(sum(split_total_amount), 0)::DECIMAL(28, 2) AS amount
FROM aged GROUP BY ALL
