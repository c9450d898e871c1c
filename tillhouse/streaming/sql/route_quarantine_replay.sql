SELECT c.seq, c.table_name AS source_table, c.change_type AS operate_type,
       CASE WHEN x.seq IS NULL THEN 'waiting' ELSE 'replayed' END AS outcome,
       r.seq AS rule_seq, x.sink_type, x.sink_table, x.payload
FROM ${shop_changes} c
LEFT JOIN ${db_route_stream} x ON x.seq = c.seq
LEFT JOIN ${route_rules_current} r
  ON r.source_table = c.table_name AND r.operate_type = c.change_type AND r.usable
WHERE c.op <> 'd' AND c.seq NOT IN (SELECT seq FROM ${route_live_rules_stream})
