-- Order lines with the product, trademark and category of their sku.
SELECT l.*, s.spu_id, s.tm_id, s.category3_id
FROM ${order_lines} l LEFT JOIN dim_sku_info s ON s.id = l.sku_id
