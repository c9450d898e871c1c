WITH defining AS (
    SELECT *, string_split(sink_columns, ',') AS names FROM table_process
    WHERE op <> 'd' AND sink_type = 'hbase' AND sink_table IS NOT NULL AND sink_columns IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY sink_table)
), listed AS (
    SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM defining
)
SELECT sink_table,
       row_number() OVER (PARTITION BY sink_table ORDER BY min(place))::INT AS position,
       column_name, 'string' AS data_type, column_name = coalesce(min(sink_pk), 'id') AS is_key,
       coalesce(min(sink_extend), '') AS sink_extend
FROM listed WHERE column_name <> '' GROUP BY sink_table, column_name
