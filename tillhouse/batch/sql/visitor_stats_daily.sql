SELECT dt, ch, is_new, count(*) FILTER (is_first) AS uv_ct, count(*) AS pv_ct,
       count(*) FILTER (is_entry) AS sv_ct, count(reason) AS uj_ct,
       coalesce(sum(page.during_time), 0)::BIGINT AS dur_sum,
       uj_ct / nullif(sv_ct, 0) AS jump_rate, pv_ct / nullif(sv_ct, 0) AS pages_per_visit,
       dur_sum / nullif(sv_ct, 0) AS ms_per_visit
FROM ${judged_views} GROUP BY dt, ch, is_new
