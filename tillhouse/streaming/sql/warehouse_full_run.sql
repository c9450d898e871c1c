WITH facts AS ${routed_facts},
order_info AS (SELECT id, province_id, create_time FROM facts WHERE sink_table = 'dwd_order_info'),
order_detail AS (SELECT * EXCLUDE (province_id) FROM facts WHERE sink_table = 'dwd_order_detail'),
payment_info AS (SELECT * FROM facts WHERE sink_table = 'dwd_payment_info'),
sku_events AS (SELECT *, sink_table[5:] AS source_table FROM facts WHERE sink_table[:4] = 'dwd_'),
page_log AS ${logged_pages},
wide AS ${order_lines}
SELECT 'dirty' AS dataset, count(*) AS row_ct FROM ${log_dirty_lines}
UNION ALL SELECT 'start', count(*) FROM ${log_start_records}
UNION ALL SELECT 'page', count(*) FROM page_log
UNION ALL SELECT 'display', count(*) FROM ${log_display_records}
UNION ALL SELECT 'cdc_capture', count(*) FROM ${cdc_capture_stream}
UNION ALL SELECT 'db_route', count(*) FROM facts
UNION ALL SELECT 'dim_upsert', count(*) FROM ${dim_upsert_stream}
UNION ALL SELECT 'unique_visit', count(*) FROM ${unique_visit_stream}
UNION ALL SELECT 'user_jump', count(*) FROM ${user_jump_stream}
UNION ALL SELECT 'order_wide', count(*) FROM wide
UNION ALL SELECT 'payment_wide', count(*) FROM wide w JOIN payment_info p USING (order_id)
          WHERE epoch(as_time(p.create_time)) - epoch(w.t) BETWEEN 0 AND 900
UNION ALL SELECT 'visitor_stats', count(*) FROM ${visitor_stats_stream}
UNION ALL SELECT 'product_stats', count(window_start) FROM ${product_totals}
UNION ALL SELECT 'province_stats', count(*)
          FROM (SELECT DISTINCT province_id, time_bucket(INTERVAL 10 SECOND, t) FROM wide)
