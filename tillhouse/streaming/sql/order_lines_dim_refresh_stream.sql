WITH lines AS (
    SELECT DISTINCT id AS detail_id, sku_id, as_time(create_time)::DATE AS dt FROM order_detail
)
SELECT l.*, CASE WHEN c.seq IS NULL THEN s.sku_name ELSE c.sku_name END AS sku_name,
       CASE WHEN c.seq IS NULL THEN s.price ELSE c.price END AS price, c.seq AS change_seq
FROM lines l
LEFT JOIN dim_sku_info s ON s.id = l.sku_id
LEFT JOIN ${sku_changes} c ON c.sku_id = l.sku_id AND NOT c.deleted AND c.ts_ms < shop_ms(l.dt)
WHERE l.sku_id IS NOT NULL AND l.dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.detail_id ORDER BY c.seq DESC) = 1
