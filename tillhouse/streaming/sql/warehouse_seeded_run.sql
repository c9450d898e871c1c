WITH facts AS ${routed_facts},
order_info AS (
    SELECT id, province_id, user_id, create_time FROM facts WHERE sink_table = 'dwd_order_info'
), order_detail AS (
    SELECT * EXCLUDE (province_id, user_id) FROM facts WHERE sink_table = 'dwd_order_detail'
), seeds AS (
    SELECT 'dim_user_info' AS sink_table, id::VARCHAR AS pk,
           MAP {'gender': gender, 'birthday': birthday} AS attrs
    FROM dim_user_info
    UNION ALL
    SELECT 'dim_sku_info', id::VARCHAR,
           MAP {'sku_name': sku_name, 'spu_id': spu_id::VARCHAR, 'tm_id': tm_id::VARCHAR,
                'category3_id': category3_id::VARCHAR}
    FROM dim_sku_info
    UNION ALL
    SELECT 'dim_spu_info', id::VARCHAR, MAP {'spu_name': spu_name} FROM dim_spu_info
    UNION ALL
    SELECT 'dim_' || base_table, id::VARCHAR,
           MAP {'name': dim_name, 'tm_name': dim_name, 'area_code': area_code,
                'iso_code': iso_code, 'iso_3166_2': iso_3166_2}
    FROM dim_base
), store AS (
    SELECT sink_table, pk, map_concat(coalesce(s.attrs, MAP {}), coalesce(u.attrs, MAP {})) AS attrs
    FROM seeds s FULL JOIN ${dim_upsert_stream} u USING (sink_table, pk)
), skus AS (
    SELECT pk, attrs['sku_name'] AS sku_name, as_id(attrs['spu_id']) AS spu_id,
           as_id(attrs['tm_id']) AS tm_id, as_id(attrs['category3_id']) AS category3_id
    FROM store WHERE sink_table = 'dim_sku_info'
)
SELECT l.detail_id, l.order_id, l.create_time, l.sku_num, l.order_price, l.split_total_amount,
       l.user_id, trunc((l.dt - as_birthday(u.attrs['birthday'])) / 365)::INT AS user_age,
       u.attrs['gender'] AS user_gender, l.province_id, p.attrs['name'] AS province_name,
       p.attrs['area_code'] AS province_area_code, p.attrs['iso_code'] AS province_iso_code,
       p.attrs['iso_3166_2'] AS province_3166_2_code, l.sku_id,
       CASE WHEN s.pk IS NULL THEN l.sku_name ELSE s.sku_name END AS sku_name,
       s.spu_id, r.attrs['spu_name'] AS spu_name, s.tm_id, t.attrs['tm_name'] AS tm_name,
       s.category3_id, c.attrs['name'] AS category3_name
FROM ${order_lines} l
LEFT JOIN store u ON u.sink_table = 'dim_user_info' AND u.pk = l.user_id::VARCHAR
LEFT JOIN store p ON p.sink_table = 'dim_base_province' AND p.pk = l.province_id::VARCHAR
LEFT JOIN skus s ON s.pk = l.sku_id::VARCHAR
LEFT JOIN store r ON r.sink_table = 'dim_spu_info' AND r.pk = s.spu_id::VARCHAR
LEFT JOIN store t ON t.sink_table = 'dim_base_trademark' AND t.pk = s.tm_id::VARCHAR
LEFT JOIN store c ON c.sink_table = 'dim_base_category3' AND c.pk = s.category3_id::VARCHAR
