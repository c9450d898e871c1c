SELECT dt, count(DISTINCT mid) AS device_ct,
       count(DISTINCT mid) FILTER (dt = first_dt) AS first_seen_ct,
       count(DISTINCT mid) FILTER (is_new = '1') AS claimed_ct,
       count(DISTINCT mid) FILTER (is_new = '1' AND dt > first_dt) AS false_claim_ct,
       first_seen_ct - claimed_ct + false_claim_ct AS unclaimed_ct
FROM (SELECT *, min(dt) OVER (PARTITION BY mid) AS first_dt FROM ${page_views})
GROUP BY dt
