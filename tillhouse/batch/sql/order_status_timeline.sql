WITH steps AS (
    SELECT as_id(pk) AS order_id, seq, ts_ms, op,
           CASE WHEN op <> 'd' THEN after_row['order_status'] END AS status
    FROM ${shop_changes} WHERE table_name = 'order_info'
)
SELECT order_id,
       min(ts_ms) FILTER (status = '1001') AS unpaid_ms,
       min(ts_ms) FILTER (status = '1002') AS paid_ms,
       min(ts_ms) FILTER (status = '1003') AS cancelled_ms,
       min(ts_ms) FILTER (status = '1004') AS finished_ms,
       min(ts_ms) FILTER (status = '1005') AS refunding_ms,
       min(ts_ms) FILTER (status = '1006') AS refunded_ms,
       last(status ORDER BY seq) FILTER (op <> 'd') AS last_status,
       last(op ORDER BY seq) = 'd' AS deleted
FROM steps WHERE order_id IS NOT NULL GROUP BY order_id
