SELECT first(seq ORDER BY view_no) AS first_seq, mid,
       last(uid ORDER BY view_no) FILTER (uid IS NOT NULL) AS uid, first(ch ORDER BY view_no) AS ch,
       min(ts) AS start_ts, max(ts) AS end_ts, first(page.page_id ORDER BY view_no) AS entry_page,
       last(page.page_id ORDER BY view_no) AS exit_page, count(*) AS pv_ct,
       coalesce(sum(page.during_time), 0)::BIGINT AS dur_sum
FROM ${judged_views} GROUP BY mid, visit_no
