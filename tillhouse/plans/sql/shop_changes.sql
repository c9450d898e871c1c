-- The row changes of the shop's database.
SELECT *,
       string_split(topic, '.')[3] AS table_name,
       CASE op WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete'
               ELSE 'read' END AS change_type,
       CASE WHEN op = 'd' THEN before_row['id'] ELSE after_row['id'] END AS pk
FROM db_changes
WHERE string_split(topic, '.')[2] = 'shop' AND len(string_split(topic, '.')) >= 3
  AND op IN ('c', 'u', 'd', 'r')
