SELECT 'dimension' AS kind, sink_table AS table_name, pk AS row_key, attrs AS fields
FROM ${dim_upsert_stream}
UNION ALL
SELECT 'dashboard', 'hourly_gmv', dt || '|' || hour_of_day,
       MAP {'dt': dt::VARCHAR, 'hour_of_day': hour_of_day::VARCHAR, 'gmv': gmv::VARCHAR,
            'order_ct': order_ct::VARCHAR, 'day_gmv': day_gmv::VARCHAR}
FROM ${gmv_running_stream}
UNION ALL
SELECT 'dashboard', 'trending_skus', stt || '|' || rank_no,
       MAP {'stt': stt, 'edt': edt, 'rank_no': rank_no::VARCHAR, 'sku_id': sku_id::VARCHAR,
            'click_ct': click_ct::VARCHAR}
FROM ${trending_skus_stream}
