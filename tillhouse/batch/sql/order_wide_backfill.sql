SELECT DISTINCT l.id AS detail_id, l.order_id, h.t::DATE AS dt, h.user_id, h.province_id,
       p.dim_name AS province_name, l.sku_id, l.sku_num, l.order_price, l.split_total_amount,
       s.spu_id, s.tm_id, s.category3_id,
       coalesce(abs(epoch(as_time(l.create_time)) - epoch(h.t)) > 5, true) AS recovered
FROM order_detail l
JOIN (SELECT *, as_time(create_time) AS t FROM order_info) h ON h.id = l.order_id
LEFT JOIN dim_base p ON p.base_table = 'base_province' AND p.id = h.province_id
LEFT JOIN dim_sku_info s ON s.id = l.sku_id
WHERE h.t IS NOT NULL
