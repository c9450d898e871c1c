SELECT window_start::VARCHAR AS stt, (window_start + INTERVAL 10 SECOND)::VARCHAR AS edt,
       p.sku_id, s.* EXCLUDE (sku_id, complete) RENAME (price AS sku_price),
       p.* EXCLUDE (window_start, dt, sku_id)
FROM ${product_totals} p LEFT JOIN ${sku_catalog_export} s ON s.sku_id = p.sku_id
WHERE window_start IS NOT NULL
