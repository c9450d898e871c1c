SELECT seq, mid, ts, uid, ar, ch, vc, is_new, page.page_id, dt FROM ${judged_views} WHERE is_first
