SELECT d.seq, d.topic, d.op,
       CASE WHEN c.seq IS NULL THEN 'not_shop_change' WHEN d.op = 'd' THEN 'delete'
            WHEN r.seq IS NULL THEN 'no_rule' ELSE 'unusable_rule' END AS reason
FROM db_changes d
LEFT JOIN ${shop_changes} c ON c.seq = d.seq
LEFT JOIN ${route_rules_current} r
  ON r.source_table = c.table_name AND r.operate_type = c.change_type
WHERE d.seq NOT IN (SELECT seq FROM ${db_route_stream})
