SELECT DISTINCT id AS order_id, user_id, total_amount, create_time,
       (t + INTERVAL 900 SECOND)::VARCHAR AS deadline
FROM (SELECT *, as_time(create_time) AS t FROM order_info) h
WHERE t IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM payment_info p
    WHERE p.order_id = h.id AND epoch(as_time(p.create_time)) - epoch(h.t) BETWEEN 0 AND 900)
