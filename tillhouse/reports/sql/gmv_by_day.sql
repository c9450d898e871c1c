WITH days AS (
    SELECT dt, coalesce(sum(order_price), 0)::DECIMAL(28, 2) AS gmv,
           coalesce(sum(split_total_amount), 0)::DECIMAL(28, 2) AS net_amount,
           count(DISTINCT order_id) AS order_ct
    FROM ${order_lines} WHERE sku_id IS NOT NULL GROUP BY dt
)
SELECT d.*, sum(d.gmv) OVER (ORDER BY d.dt)::DECIMAL(28, 2) AS running_gmv,
       d.gmv::DOUBLE / nullif(p.gmv, 0) AS ratio_to_prior
FROM days d LEFT JOIN days p ON p.dt = d.dt - 1
