SELECT seq, mid, ts, ar, ch, vc, is_new, page.page_id, reason
FROM ${judged_views} WHERE reason IS NOT NULL
