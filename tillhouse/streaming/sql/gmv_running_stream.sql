WITH hours AS (
    SELECT dt, hour(t)::INT AS hour_of_day, coalesce(sum(order_price), 0)::DECIMAL(28, 2) AS gmv,
           count(DISTINCT order_id) AS order_ct
    FROM ${order_lines} WHERE sku_id IS NOT NULL GROUP BY ALL
)
SELECT *, sum(gmv) OVER (PARTITION BY dt ORDER BY hour_of_day)::DECIMAL(28, 2) AS day_gmv FROM hours
