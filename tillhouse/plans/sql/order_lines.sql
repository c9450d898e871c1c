-- Headers paired with the lines created within five seconds of them.
SELECT l.id AS detail_id, l.* EXCLUDE (id, create_time, t), h.* EXCLUDE (id), h.t::DATE AS dt
FROM (SELECT *, as_time(create_time) AS t FROM order_info) h
JOIN (SELECT *, as_time(create_time) AS t FROM order_detail) l
  ON l.order_id = h.id AND abs(epoch(l.t) - epoch(h.t)) <= 5
