SELECT seq, mid, ts,
       max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts,
       (ts // 10000 + 1) * 10000 AS window_end, high_ts - ts AS behind_ms
FROM ${page_views} QUALIFY window_end <= high_ts - 2000
