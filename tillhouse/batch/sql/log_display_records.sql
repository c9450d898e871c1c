WITH listed AS (
    SELECT seq, as_text(doc -> '$.page.page_id') AS page_id,
           json_extract(doc, '$.displays[*]') AS displays
    FROM ${log_records} WHERE NOT is_start
), shown AS (
    SELECT seq, generate_subscripts(displays, 1)::INT AS position, page_id, unnest(displays) AS d
    FROM listed
)
SELECT seq, position, page_id, as_text(d -> '$.display_type') AS display_type,
       as_text(d -> '$.item') AS item, as_text(d -> '$.item_type') AS item_type,
       try_cast(as_integer(d ->> '$.order') AS INT) AS display_order,
       try_cast(as_integer(d ->> '$.pos_id') AS INT) AS pos_id
FROM shown WHERE json_type(d) = 'OBJECT'
