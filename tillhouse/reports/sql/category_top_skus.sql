WITH sales AS (
    SELECT category3_id, sku_id, coalesce(sum(sku_num), 0)::BIGINT AS units,
           coalesce(sum(split_total_amount), 0)::DECIMAL(28, 2) AS amount
    FROM ${classified_lines} WHERE category3_id IS NOT NULL GROUP BY category3_id, sku_id
)
SELECT x.category3_id, c.dim_name AS category3_name,
       row_number() OVER (category ORDER BY units DESC, amount DESC, sku_id)::INT AS rank_no,
       sku_id, s.sku_name, units, amount, units / nullif(sum(units) OVER category, 0) AS unit_share
FROM sales x
JOIN dim_sku_info s ON s.id = x.sku_id
LEFT JOIN dim_base c ON c.base_table = 'base_category3' AND c.id = x.category3_id
WINDOW category AS (PARTITION BY x.category3_id)
QUALIFY rank_no <= 5
