WITH totals AS (
    SELECT dt, tm_id, coalesce(sum(order_price), 0)::DECIMAL(28, 2) AS gmv,
           count(DISTINCT order_id) AS order_ct
    FROM ${classified_lines} WHERE tm_id IS NOT NULL GROUP BY dt, tm_id
)
SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY gmv DESC, tm_id)::INT AS rank_no,
       tm_id, d.dim_name AS tm_name, gmv, order_ct
FROM totals LEFT JOIN dim_base d ON d.base_table = 'base_trademark' AND d.id = tm_id
QUALIFY rank_no <= 10
