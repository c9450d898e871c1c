SELECT * EXCLUDE (doc, is_start, ts),
       json_type(doc, '$.page') IS NOT DISTINCT FROM 'OBJECT' AS has_page,
       as_text(doc -> '$.page.page_id') AS page_id,
       as_text(doc -> '$.page.last_page_id') AS last_page_id,
       as_integer(doc ->> '$.page.during_time') AS during_time,
       as_text(doc -> '$.page.item') AS item,
       as_text(doc -> '$.page.item_type') AS item_type,
       as_text(doc -> '$.page.source_type') AS source_type,
       coalesce(json_array_length(doc, '$.displays'), 0)::INT AS display_ct,
       coalesce(json_array_length(doc, '$.actions'), 0)::INT AS action_ct,
       ts
FROM ${log_records} WHERE NOT is_start
