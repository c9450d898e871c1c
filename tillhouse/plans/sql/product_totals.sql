-- Product measures per sku and ten-second window (dt is null), and per sku and day.
SELECT time_bucket(INTERVAL 10 SECOND, t) AS window_start, t::DATE AS dt, sku_id,
       count(*) FILTER (kind = 'display') AS display_ct,
       count(*) FILTER (kind = 'click') AS click_ct,
       count(*) FILTER (kind = 'favor_info') AS favor_ct,
       count(*) FILTER (kind = 'cart_info') AS cart_ct,
       coalesce(sum(sku_num), 0)::BIGINT AS order_sku_num,
       coalesce(sum(amount) FILTER (kind = 'order'), 0)::DECIMAL(28, 2) AS order_amount,
       count(DISTINCT order_id) FILTER (kind = 'order') AS order_ct,
       coalesce(sum(amount) FILTER (kind = 'payment'), 0)::DECIMAL(28, 2) AS payment_amount,
       count(DISTINCT order_id) FILTER (kind = 'payment') AS paid_order_ct,
       count(DISTINCT order_id) FILTER (kind = 'order_refund_info') AS refund_order_ct,
       coalesce(sum(amount) FILTER (kind = 'order_refund_info'), 0)::DECIMAL(28, 2)
           AS refund_amount,
       count(*) FILTER (kind = 'comment_info') AS comment_ct,
       count(*) FILTER (kind = 'comment_info' AND appraise = '1201') AS good_comment_ct,
       min(shop_ms(t)) AS ts
FROM ${product_events}
GROUP BY GROUPING SETS ((window_start, sku_id), (dt, sku_id))
