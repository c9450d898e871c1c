-- Page views that know whether they are a day's first entry and whether they are a jump.
SELECT *,
       is_entry AND seq = min(seq) OVER (PARTITION BY mid, dt, is_entry) AS is_first,
       CASE WHEN NOT is_entry THEN NULL
            WHEN coalesce(lead(ts) OVER device - ts >= 10000, true) THEN 'timeout'
            WHEN lead(is_entry) OVER device THEN 'next_entry' END AS reason,
       sum(is_entry::INT) OVER device AS visit_no,
       row_number() OVER device AS view_no
FROM ${page_views}
WINDOW device AS (PARTITION BY mid ORDER BY ts, seq)
