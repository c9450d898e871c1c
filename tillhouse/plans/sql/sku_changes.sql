-- The typed changes of the sku table. A delete has no attributes.
SELECT as_id(pk) AS sku_id, seq, ts_ms, op = 'd' AS deleted,
       image['sku_name'] AS sku_name, as_amount(image['price']) AS price,
       as_id(image['spu_id']) AS spu_id, as_id(image['tm_id']) AS tm_id,
       as_id(image['category3_id']) AS category3_id
FROM (SELECT *, CASE WHEN op <> 'd' THEN after_row END AS image FROM ${shop_changes})
WHERE table_name = 'sku_info' AND as_id(pk) IS NOT NULL
