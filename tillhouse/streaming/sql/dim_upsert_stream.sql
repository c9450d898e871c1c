WITH cells AS (
    SELECT x.seq, x.sink_table, x.payload[r.sink_pk] AS pk, unnest(map_entries(x.payload)) AS cell
    FROM ${db_route_stream} x
    JOIN ${shop_changes} c USING (seq)
    JOIN ${route_rules_current} r
      ON r.source_table = c.table_name AND r.operate_type = c.change_type
    WHERE x.sink_type = 'hbase'
), newest AS (
    SELECT * FROM cells WHERE pk IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY sink_table, pk, cell.key)
)
SELECT sink_table, pk, map_from_entries(list(cell)) AS attrs, max(seq) AS last_seq
FROM newest GROUP BY sink_table, pk
