SELECT dataset, seq, coalesce(position, 0) AS position, mid, is_new, page_id, item, ts
FROM (
    SELECT 'dirty' AS dataset, seq FROM ${log_dirty_lines}
    UNION ALL BY NAME
    SELECT 'start' AS dataset, seq, mid, is_new, ts FROM ${log_start_records}
    UNION ALL BY NAME
    SELECT 'page' AS dataset, seq, mid, is_new, ts, page_id, item FROM ${log_page_records}
    UNION ALL BY NAME
    SELECT 'display' AS dataset, seq, position, page_id, item FROM ${log_display_records}
)
