WITH lines AS ${classified_lines},
known AS (SELECT * FROM lines SEMI JOIN dim_sku_info s ON s.id = sku_id),
misses AS (
    SELECT 'user' AS dimension, user_id AS lookup_id, order_id, split_total_amount
    FROM lines ANTI JOIN dim_user_info d ON d.id = user_id
    UNION ALL SELECT 'province', province_id, order_id, split_total_amount
    FROM lines ANTI JOIN dim_base d ON d.id = province_id AND base_table = 'base_province'
    UNION ALL SELECT 'sku', sku_id, order_id, split_total_amount
    FROM lines ANTI JOIN dim_sku_info d ON d.id = sku_id
    UNION ALL SELECT 'spu', spu_id, order_id, split_total_amount
    FROM known ANTI JOIN dim_spu_info d ON d.id = spu_id
    UNION ALL SELECT 'trademark', tm_id, order_id, split_total_amount
    FROM known ANTI JOIN dim_base d ON d.id = tm_id AND base_table = 'base_trademark'
    UNION ALL SELECT 'category3', category3_id, order_id, split_total_amount
    FROM known ANTI JOIN dim_base d ON d.id = category3_id AND base_table = 'base_category3'
)
SELECT dimension, lookup_id, count(*) AS row_ct, count(DISTINCT order_id) AS order_ct,
       coalesce(sum(split_total_amount), 0)::DECIMAL(28, 2) AS amount
FROM misses GROUP BY dimension, lookup_id
