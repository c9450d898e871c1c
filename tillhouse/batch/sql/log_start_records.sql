SELECT * EXCLUDE (doc, is_start, ts),
       as_text(doc -> '$.start.entry') AS entry,
       as_integer(doc ->> '$.start.loading_time') AS loading_time,
       as_integer(doc ->> '$.start.open_ad_id') AS open_ad_id,
       as_integer(doc ->> '$.start.open_ad_ms') AS open_ad_ms,
       as_integer(doc ->> '$.start.open_ad_skip_ms') AS open_ad_skip_ms,
       ts
FROM ${log_records} WHERE is_start
