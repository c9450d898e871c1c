WITH images AS (
    SELECT *, list_sort(coalesce(map_entries(before_row), [])) AS old_image,
           list_sort(coalesce(map_entries(after_row), [])) AS new_image
    FROM ${shop_changes} WHERE pk IS NOT NULL
)
SELECT seq, lag(seq) OVER w AS prev_seq, table_name, pk,
       CASE WHEN op = lag(op) OVER w AND ts_ms = lag(ts_ms) OVER w
                 AND old_image IS NOT DISTINCT FROM lag(old_image) OVER w
                 AND new_image IS NOT DISTINCT FROM lag(new_image) OVER w THEN 'repeat'
            WHEN op = 'c' AND lag(op) OVER w <> 'd' THEN 'insert_over_live'
            WHEN op IN ('u', 'd') AND lag(op) OVER w = 'd' THEN 'change_after_delete'
            WHEN op IN ('u', 'd') AND old_image IS DISTINCT FROM lag(new_image) OVER w
                 THEN 'before_differs' END AS problem
FROM images
WINDOW w AS (PARTITION BY table_name, pk ORDER BY seq)
QUALIFY prev_seq IS NOT NULL AND problem IS NOT NULL
