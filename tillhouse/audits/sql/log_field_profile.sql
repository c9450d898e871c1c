WITH sections AS (
    SELECT doc, as_epoch_ms(received_ms) AS valid_ms,
           unnest(['root', 'common', 'page', 'start']) AS section,
           unnest(['$', '$.common', '$.page', '$.start']) AS path
    FROM ${log_lines} WHERE reason IS NULL
), members AS (
    SELECT shop_time(valid_ms)::DATE AS dt, section, json_extract(doc, path) AS part,
           unnest(list_distinct(json_keys(doc, path))) AS field
    FROM sections
)
SELECT dt, section, field, count(*) AS line_ct,
       count(*) FILTER (
           json_type(part, '/' || replace(replace(field, '~', '~0'), '/', '~1')) = 'NULL'
       ) AS null_ct
FROM members GROUP BY dt, section, field
