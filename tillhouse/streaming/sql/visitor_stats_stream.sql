SELECT window_start::VARCHAR AS stt, (window_start + INTERVAL 10 SECOND)::VARCHAR AS edt,
       vc, ch, ar, is_new, count(*) FILTER (is_first) AS uv_ct, count(*) AS pv_ct,
       count(*) FILTER (is_entry) AS sv_ct, count(reason) AS uj_ct,
       coalesce(sum(page.during_time), 0)::BIGINT AS dur_sum, min(ts) AS ts
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, t) AS window_start FROM ${judged_views})
GROUP BY window_start, vc, ch, ar, is_new
