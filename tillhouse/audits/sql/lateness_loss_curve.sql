WITH arrivals AS (
    SELECT dt, (ts // 10000 + 1) * 10000 AS window_end,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
    FROM ${page_views}
)
SELECT dt, lateness_seconds, count(*) AS view_ct,
       count(*) FILTER (window_end <= high_ts - 1000 * lateness_seconds) AS late_ct,
       late_ct / view_ct AS late_share
FROM (SELECT *, unnest([2, 10, 60, 600, 3600, 21600, 86400]) AS lateness_seconds FROM arrivals)
GROUP BY dt, lateness_seconds
