SELECT l.id AS detail_id, l.order_id, l.sku_id, l.split_total_amount AS amount, c.seq AS click_seq,
       c.ch, c.page.source_type, shop_ms(h.t) - c.ts AS lag_ms
FROM order_detail l
JOIN (SELECT *, as_time(create_time) AS t FROM order_info) h ON h.id = l.order_id
LEFT JOIN ${page_views} c ON c.uid = h.user_id AND c.clicked_sku = l.sku_id
                         AND c.t BETWEEN h.t - INTERVAL 24 HOUR AND h.t
WHERE h.t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY c.ts DESC, c.seq DESC) = 1
