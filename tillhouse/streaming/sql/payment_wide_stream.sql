SELECT p.id AS payment_id, p.subject, p.payment_type, p.create_time AS payment_create_time,
       p.callback_time,
       w.* EXCLUDE (expire_time, operate_time, create_date, create_hour)
           REPLACE (p.user_id AS user_id, p.total_amount AS total_amount)
           RENAME (create_time AS order_create_time)
FROM ${order_wide_stream} w
JOIN payment_info p ON p.order_id = w.order_id
WHERE epoch(as_time(p.create_time)) - epoch(as_time(w.create_time)) BETWEEN 0 AND 900
