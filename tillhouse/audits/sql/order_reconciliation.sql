WITH lines AS (
    SELECT order_id, count(*) AS n, sum(split_total_amount) AS amount
    FROM (SELECT DISTINCT * FROM order_detail) GROUP BY order_id
), payments AS (
    SELECT order_id, count(*) AS n, sum(total_amount) AS amount
    FROM (SELECT DISTINCT * FROM payment_info) WHERE callback_time IS NOT NULL GROUP BY order_id
)
SELECT h.id AS order_id, h.total_amount,
       coalesce(l.n, 0) AS line_ct, coalesce(l.amount, 0)::DECIMAL(28, 2) AS line_amount,
       coalesce(p.n, 0) AS payment_ct, coalesce(p.amount, 0)::DECIMAL(28, 2) AS paid_amount,
       (h.total_amount - line_amount - coalesce(h.feight_fee, 0))::DECIMAL(28, 2) AS line_gap,
       (paid_amount - h.total_amount)::DECIMAL(28, 2) AS payment_gap,
       CASE WHEN h.total_amount IS NULL THEN 'no_total' WHEN line_ct = 0 THEN 'no_lines'
            WHEN line_gap <> 0 THEN 'lines_differ' WHEN payment_ct = 0 THEN 'unpaid'
            WHEN payment_ct > 1 THEN 'paid_twice' WHEN payment_gap <> 0 THEN 'payment_differs'
            ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT * FROM order_info) h
LEFT JOIN lines l ON l.order_id = h.id
LEFT JOIN payments p ON p.order_id = h.id
