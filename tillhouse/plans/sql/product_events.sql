-- Everything that happens to a sku, with its kind and shop time.
WITH views AS ${page_views}, lines AS ${order_lines}
SELECT * FROM (
    SELECT 'click' AS kind, clicked_sku AS sku_id, t FROM views
    UNION ALL BY NAME
    SELECT 'display' AS kind, as_id(shown.item) AS sku_id, t
    FROM (SELECT t, unnest(displays) AS shown FROM views) WHERE shown.item_type = 'sku_id'
    UNION ALL BY NAME
    SELECT source_table AS kind, sku_id, as_time(create_time) AS t, order_id,
           refund_amount AS amount, appraise
    FROM sku_events
    WHERE source_table IN ('cart_info', 'favor_info', 'order_refund_info', 'comment_info')
    UNION ALL BY NAME
    SELECT 'order' AS kind, sku_id, t, order_id, order_price AS amount, sku_num FROM lines
    UNION ALL BY NAME
    SELECT 'payment' AS kind, l.sku_id, p.t, l.order_id, l.order_price AS amount
    FROM lines l JOIN (SELECT order_id, as_time(create_time) AS t FROM payment_info) p
      ON p.order_id = l.order_id AND epoch(p.t) - epoch(l.t) BETWEEN 0 AND 900
)
WHERE sku_id IS NOT NULL AND t IS NOT NULL
