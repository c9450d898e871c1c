SELECT l.detail_id, l.order_id, l.sku_id, l.order_price, l.sku_num,
       CASE WHEN s.sku_id IS NULL THEN l.sku_name ELSE s.sku_name END AS sku_name,
       l.province_id, l.order_status, l.user_id, l.total_amount, l.activity_reduce_amount,
       l.coupon_reduce_amount, l.original_total_amount, l.feight_fee,
       NULL::DECIMAL(18, 2) AS split_feight_fee, l.split_activity_amount, l.split_coupon_amount,
       l.split_total_amount, NULL::VARCHAR AS expire_time, l.create_time,
       NULL::VARCHAR AS operate_time, l.dt::VARCHAR AS create_date,
       strftime(l.t, '%H') AS create_hour, p.dim_name AS province_name,
       p.area_code AS province_area_code, p.iso_code AS province_iso_code,
       p.iso_3166_2 AS province_3166_2_code,
       trunc((l.dt - as_birthday(u.birthday)) / 365)::INT AS user_age, u.gender AS user_gender,
       s.spu_id, s.tm_id, s.category3_id, s.spu_name, s.tm_name, s.category3_name
FROM ${order_lines} l
LEFT JOIN dim_user_info u ON u.id = l.user_id
LEFT JOIN dim_base p ON p.base_table = 'base_province' AND p.id = l.province_id
LEFT JOIN ${sku_catalog_export} s ON s.sku_id = l.sku_id
