SELECT seq, mid, ts, uid, ar, ch, vc, is_new, page.page_id, reason, dt
FROM ${judged_views} WHERE reason IS NOT NULL
