WITH records AS (
    SELECT 'line' AS source_table, id, sku_id, order_id FROM order_detail
    UNION BY NAME
    SELECT * FROM sku_events WHERE source_table IN ('order_refund_info', 'comment_info')
)
SELECT s.spu_id, p.spu_name,
       count(DISTINCT order_id) FILTER (source_table = 'line') AS order_ct,
       count(DISTINCT order_id) FILTER (source_table = 'order_refund_info') AS refund_order_ct,
       coalesce(sum(refund_amount) FILTER (source_table = 'order_refund_info'), 0)::DECIMAL(28, 2)
           AS refund_amount,
       count(*) FILTER (source_table = 'comment_info') AS comment_ct,
       count(*) FILTER (source_table = 'comment_info' AND appraise = '1201') AS good_comment_ct,
       refund_order_ct / nullif(order_ct, 0) AS refund_rate,
       good_comment_ct / nullif(comment_ct, 0) AS good_rate
FROM records r JOIN dim_sku_info s ON s.id = r.sku_id LEFT JOIN dim_spu_info p ON p.id = s.spu_id
WHERE s.spu_id IS NOT NULL
GROUP BY s.spu_id, p.spu_name
