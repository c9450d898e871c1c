SELECT seq, mid, ts, page.page_id, page.last_page_id, page.item
FROM (SELECT min(seq) AS seq, * EXCLUDE (seq) FROM ${page_views} GROUP BY ALL)
