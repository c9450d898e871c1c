WITH headers AS (SELECT DISTINCT *, as_time(create_time) AS t FROM order_info)
SELECT l.id AS detail_id, l.order_id, h.order_status, h.create_time,
       h.t::DATE::VARCHAR AS create_date, h.coupon_reduce_amount, h.activity_reduce_amount,
       h.original_total_amount, h.feight_fee, h.total_amount, h.user_id, l.sku_id,
       coalesce(l.sku_name, s.sku_name) AS sku_name,
       coalesce(l.order_price, s.price) AS order_price,
       l.sku_num, l.split_activity_amount, l.split_coupon_amount, l.split_total_amount,
       (CASE WHEN abs(epoch(as_time(l.create_time)) - epoch(h.t)) <= 5 THEN 0
             ELSE list_count([h.order_status, h.create_time, h.t::VARCHAR, h.user_id::VARCHAR])
                + list_count([h.coupon_reduce_amount, h.activity_reduce_amount,
                              h.original_total_amount, h.feight_fee, h.total_amount]) END
        + (l.sku_name IS NULL AND s.sku_name IS NOT NULL)::INT
        + (l.order_price IS NULL AND s.price IS NOT NULL)::INT)::INT AS filled_ct
FROM (SELECT DISTINCT * FROM order_detail) l
LEFT JOIN headers h ON h.id = l.order_id
LEFT JOIN dim_sku_info s ON s.id = l.sku_id
