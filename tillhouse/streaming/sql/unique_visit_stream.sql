SELECT mid, dt, seq, ts, uid, ar, ch, vc, is_new, page.page_id
FROM ${judged_views} WHERE is_first
