-- The page records of the raw log, with the columns of page_log that the statistics use.
SELECT p.seq, mid, as_id(uid) AS uid, ar, ch, is_new, vc, ts, displays,
       CASE WHEN has_page THEN struct_pack(page_id, last_page_id, during_time, item, item_type)
            END AS page
FROM ${log_page_records} p
LEFT JOIN (
    SELECT seq, list(struct_pack(item, item_type)) AS displays
    FROM ${log_display_records} GROUP BY seq
) d USING (seq)
