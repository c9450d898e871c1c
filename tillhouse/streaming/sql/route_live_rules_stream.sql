WITH ruled AS (
    SELECT c.seq, c.after_row, r.seq AS rule_seq, r.op, r.sink_type, r.sink_table, r.sink_columns
    FROM ${shop_changes} c
    JOIN table_process r
      ON r.source_table = c.table_name AND r.operate_type = c.change_type AND r.ts_ms <= c.ts_ms
    WHERE c.op <> 'd'
    QUALIFY r.seq = max(r.seq) OVER (PARTITION BY c.seq)
)
SELECT seq, rule_seq, sink_type, sink_table,
       map_from_entries([e FOR e IN map_entries(coalesce(after_row, MAP {}))
                         IF list_contains(string_split(sink_columns, ','), e.key)]) AS payload
FROM ruled
WHERE op <> 'd' AND sink_type IN ('kafka', 'hbase', 'clickhouse')
  AND sink_table IS NOT NULL AND sink_columns IS NOT NULL
