WITH carts AS (
    SELECT DISTINCT id, user_id, sku_id, as_time(create_time) AS t FROM sku_events
    WHERE source_table = 'cart_info' AND user_id IS NOT NULL AND sku_id IS NOT NULL
      AND t IS NOT NULL
), bought AS (
    SELECT h.id, h.user_id, l.sku_id, as_time(h.create_time) AS t
    FROM order_info h JOIN order_detail l ON l.order_id = h.id
)
SELECT c.id AS cart_id, c.user_id, c.sku_id, c.t::DATE AS dt, b.id AS order_id,
       (epoch(b.t) - epoch(c.t))::BIGINT AS wait_seconds
FROM carts c
LEFT JOIN bought b ON b.user_id = c.user_id AND b.sku_id = c.sku_id
                  AND b.t BETWEEN c.t AND c.t + INTERVAL 86400 SECOND
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY b.t, b.id) = 1
