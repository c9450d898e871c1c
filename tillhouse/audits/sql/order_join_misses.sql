WITH headers AS (SELECT DISTINCT id, as_time(create_time) AS t FROM order_info),
joined AS ${order_lines},
verdicts AS (
    SELECT 'order_info' AS source_table, id, id AS order_id,
           CASE WHEN t IS NULL THEN 'bad_time'
                WHEN NOT EXISTS (FROM order_detail l WHERE l.order_id = h.id) THEN 'no_line'
                WHEN id NOT IN (SELECT order_id FROM joined) THEN 'outside_bound' END AS reason
    FROM headers h
    UNION
    SELECT 'order_detail', l.id, l.order_id,
           CASE WHEN as_time(l.create_time) IS NULL THEN 'bad_time'
                WHEN h.id IS NULL THEN 'no_order'
                WHEN l.id NOT IN (SELECT detail_id FROM joined) THEN 'outside_bound' END
    FROM order_detail l LEFT JOIN headers h ON h.id = l.order_id
    UNION
    SELECT 'payment_info', p.id, p.order_id,
           CASE WHEN as_time(p.create_time) IS NULL THEN 'bad_time'
                WHEN h.id IS NULL THEN 'no_order'
                WHEN h.id NOT IN (SELECT order_id FROM joined) THEN 'order_lost'
                WHEN epoch(as_time(p.create_time)) - epoch(h.t) NOT BETWEEN 0 AND 900
                     THEN 'outside_bound' END
    FROM payment_info p LEFT JOIN headers h ON h.id = p.order_id
)
SELECT * FROM verdicts WHERE reason IS NOT NULL
