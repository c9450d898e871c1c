WITH buyers AS (
    SELECT tm_id, count(DISTINCT order_id) AS order_ct, count(DISTINCT dt) AS day_ct
    FROM ${classified_lines} WHERE tm_id IS NOT NULL AND user_id IS NOT NULL GROUP BY tm_id, user_id
)
SELECT tm_id, d.dim_name AS tm_name, count(*) AS buyer_ct,
       count(*) FILTER (order_ct > 1) AS repeat_buyer_ct,
       count(*) FILTER (day_ct > 1) AS later_day_buyer_ct, repeat_buyer_ct / buyer_ct AS repeat_rate
FROM buyers LEFT JOIN dim_base d ON d.base_table = 'base_trademark' AND d.id = tm_id
GROUP BY tm_id, tm_name
