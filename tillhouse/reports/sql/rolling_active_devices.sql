WITH active AS (SELECT mid, dt, ch FROM ${page_views} WHERE is_entry)
SELECT d.dt, d.ch, count(DISTINCT mid) FILTER (a.dt = d.dt) AS day_ct,
       count(DISTINCT mid) AS week_ct, day_ct / week_ct AS stickiness
FROM (SELECT DISTINCT dt, ch FROM active) d
JOIN active a ON a.ch IS NOT DISTINCT FROM d.ch AND a.dt BETWEEN d.dt - 6 AND d.dt
GROUP BY d.dt, d.ch
