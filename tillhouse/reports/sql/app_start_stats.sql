SELECT os, vc, count(*) AS start_ct, count(*) FILTER (loading_time >= 0) AS timed_ct,
       avg(loading_time) FILTER (loading_time >= 0) AS avg_loading_ms,
       (list(loading_time ORDER BY loading_time) FILTER (loading_time >= 0))
           [(95 * timed_ct + 99) // 100] AS p95_loading_ms,
       count(open_ad_id) AS ad_ct, count(open_ad_id) FILTER (open_ad_skip_ms > 0) AS skip_ct
FROM ${log_start_records} GROUP BY os, vc
