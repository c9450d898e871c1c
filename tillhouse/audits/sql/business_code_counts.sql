WITH uses AS (
    SELECT 'order_status' AS field, order_status AS code, id FROM order_info
    UNION SELECT 'payment_type', payment_type, id FROM payment_info
    UNION SELECT 'appraise', appraise, id FROM sku_events WHERE source_table = 'comment_info'
    UNION SELECT 'refund_reason_type', refund_reason_type, id FROM sku_events
          WHERE source_table = 'order_refund_info'
)
SELECT field, code, d.dim_name AS label, count(*) AS row_ct,
       count(*) / sum(count(*)) OVER (PARTITION BY field) AS share
FROM uses LEFT JOIN dim_base d ON d.base_table = 'base_dic' AND d.id::VARCHAR = code
GROUP BY field, code, label
