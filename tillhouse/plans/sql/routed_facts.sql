-- Routed payloads with the typed entries that joins and measures use.
SELECT sink_table, as_id(payload['id']) AS id, as_id(payload['order_id']) AS order_id,
       as_id(payload['province_id']) AS province_id, as_id(payload['sku_id']) AS sku_id,
       as_id(payload['sku_num']) AS sku_num, as_amount(payload['order_price']) AS order_price,
       as_amount(payload['refund_amount']) AS refund_amount, payload['appraise'] AS appraise,
       payload['create_time'] AS create_time, as_id(payload['user_id']) AS user_id,
       payload['sku_name'] AS sku_name,
       as_amount(payload['split_total_amount']) AS split_total_amount
FROM ${db_route_stream}
