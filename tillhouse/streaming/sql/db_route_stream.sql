SELECT c.seq, r.sink_type, r.sink_table,
       map_from_entries([e FOR e IN map_entries(coalesce(c.after_row, MAP {}))
                         IF list_contains(string_split(r.sink_columns, ','), e.key)]) AS payload
FROM ${shop_changes} c
JOIN ${route_rules_current} r ON r.source_table = c.table_name AND r.operate_type = c.change_type
WHERE c.op <> 'd' AND r.usable
