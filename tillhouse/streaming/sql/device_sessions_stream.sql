WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) AS gap FROM ${page_views}
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY mid ORDER BY ts, seq) AS session_no
    FROM gaps
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pv_ct,
       count(*) FILTER (is_entry) AS entry_ct, coalesce(sum(page.during_time), 0)::BIGINT AS dur_sum
FROM numbered GROUP BY mid, session_no
