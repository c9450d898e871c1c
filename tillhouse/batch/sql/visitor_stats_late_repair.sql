WITH marked AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, t) AS window_start,
           seq IN (SELECT seq FROM ${late_page_views}) AS is_late
    FROM ${page_views}
)
SELECT window_start::VARCHAR AS stt, (window_start + INTERVAL 10 SECOND)::VARCHAR AS edt,
       vc, ch, ar, is_new, count(*) FILTER (NOT is_late) AS on_time_ct,
       count(*) FILTER (is_late) AS late_ct, count(*) AS pv_ct, count(*) FILTER (is_entry) AS sv_ct,
       coalesce(sum(page.during_time), 0)::BIGINT AS dur_sum
FROM marked GROUP BY window_start, vc, ch, ar, is_new HAVING late_ct > 0
