SELECT source_table, operate_type, seq, sink_type, sink_table, sink_columns,
       coalesce(sink_pk, 'id') AS sink_pk, coalesce(sink_extend, '') AS sink_extend,
       coalesce(sink_type IN ('kafka', 'hbase', 'clickhouse'), false)
           AND sink_table IS NOT NULL AND sink_columns IS NOT NULL AS usable
FROM table_process
QUALIFY seq = max(seq) OVER (PARTITION BY source_table, operate_type) AND op <> 'd'
