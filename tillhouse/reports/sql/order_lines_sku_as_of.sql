WITH lines AS (SELECT DISTINCT *, as_time(create_time) AS t FROM order_detail)
SELECT l.id AS detail_id, l.sku_id, l.order_price,
       CASE WHEN c.deleted THEN 'deleted' WHEN c.seq IS NOT NULL THEN 'change'
            WHEN s.id IS NOT NULL THEN 'snapshot' ELSE 'unknown' END AS origin,
       CASE WHEN c.seq IS NULL THEN s.sku_name ELSE c.sku_name END AS sku_name,
       CASE WHEN c.seq IS NULL THEN s.price ELSE c.price END AS price,
       CASE WHEN c.seq IS NULL THEN s.category3_id ELSE c.category3_id END AS category3_id
FROM lines l
LEFT JOIN dim_sku_info s ON s.id = l.sku_id
LEFT JOIN ${sku_changes} c ON c.sku_id = l.sku_id AND c.ts_ms <= shop_ms(l.t)
WHERE l.sku_id IS NOT NULL AND l.t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY c.ts_ms DESC, c.seq DESC) = 1
