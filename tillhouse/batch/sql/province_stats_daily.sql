WITH totals AS (
    SELECT dt, province_id, p.dim_name AS province_name, p.iso_code AS province_iso_code,
           count(*) AS line_ct, count(DISTINCT order_id) AS order_ct,
           count(DISTINCT user_id) AS buyer_ct,
           coalesce(sum(split_total_amount), 0)::DECIMAL(28, 2) AS order_amount
    FROM ${order_lines} l
    LEFT JOIN dim_base p ON p.base_table = 'base_province' AND p.id = l.province_id
    GROUP BY ALL
)
SELECT *, order_amount::DOUBLE / nullif(sum(order_amount) OVER (PARTITION BY dt), 0) AS share
FROM totals
