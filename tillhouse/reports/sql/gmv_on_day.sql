SELECT date_key, 0 AS status, sum(order_amount)::DECIMAL(28, 2) AS gmv
FROM (VALUES (20240229), (20240301), (20240401)) requests(date_key)
LEFT JOIN ${product_stats_daily} ON strftime(dt, '%Y%m%d')::INT = date_key
GROUP BY date_key
