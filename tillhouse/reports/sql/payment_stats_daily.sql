WITH payments AS (
    SELECT DISTINCT p.*, (epoch(p.t) - epoch(l.t))::BIGINT AS delay
    FROM (SELECT *, as_time(create_time) AS t FROM payment_info) p
    JOIN ${order_lines} l ON l.order_id = p.order_id
)
SELECT t::DATE AS dt, payment_type, d.dim_name AS label, count(*) AS payment_ct,
       count(callback_time) AS confirmed_ct, count(DISTINCT order_id) AS order_ct,
       coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS amount,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay
FROM payments LEFT JOIN dim_base d ON d.base_table = 'base_dic' AND d.id::VARCHAR = payment_type
WHERE delay BETWEEN 0 AND 900
GROUP BY dt, payment_type, label
