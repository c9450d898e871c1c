SELECT s.id AS sku_id, s.sku_name, s.price, s.spu_id, p.spu_name, s.tm_id, t.dim_name AS tm_name,
       s.category3_id, c.dim_name AS category3_name,
       p.id IS NOT NULL AND t.id IS NOT NULL AND c.id IS NOT NULL AS complete
FROM dim_sku_info s
LEFT JOIN dim_spu_info p ON p.id = s.spu_id
LEFT JOIN dim_base t ON t.base_table = 'base_trademark' AND t.id = s.tm_id
LEFT JOIN dim_base c ON c.base_table = 'base_category3' AND c.id = s.category3_id
