WITH facts AS ${routed_facts},
order_info AS (SELECT id, create_time FROM facts WHERE sink_table = 'dwd_order_info'),
order_detail AS (SELECT * FROM facts WHERE sink_table = 'dwd_order_detail'),
payment_info AS (SELECT * FROM facts WHERE sink_table = 'dwd_payment_info'),
sku_events AS (SELECT *, sink_table[5:] AS source_table FROM facts WHERE sink_table[:4] = 'dwd_'),
page_log AS (
    SELECT '' AS mid, 0::BIGINT AS ts, [{'item': '', 'item_type': ''}] AS displays,
           {'page_id': '', 'last_page_id': '', 'item': '', 'item_type': ''} AS page
    WHERE false
)
SELECT window_start::VARCHAR AS stt, (window_start + INTERVAL 10 SECOND)::VARCHAR AS edt,
       * EXCLUDE (window_start, dt, display_ct, click_ct, ts)
FROM ${product_totals} WHERE window_start IS NOT NULL
