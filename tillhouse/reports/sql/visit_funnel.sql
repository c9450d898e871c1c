WITH visits AS (
    SELECT min(dt) AS dt, first(ch ORDER BY view_no) AS ch,
           string_agg(CASE page.page_id WHEN 'good_detail' THEN 'd' WHEN 'cart' THEN 'c'
                           WHEN 'trade' THEN 't' WHEN 'payment' THEN 'p' ELSE '-' END,
                      '' ORDER BY view_no) AS path
    FROM ${judged_views} GROUP BY mid, visit_no
)
SELECT dt, ch, count(*) AS visit_ct, count(*) FILTER (path LIKE '%d%') AS detail_ct,
       count(*) FILTER (path LIKE '%d%c%') AS cart_ct,
       count(*) FILTER (path LIKE '%d%c%t%') AS trade_ct,
       count(*) FILTER (path LIKE '%d%c%t%p%') AS payment_ct
FROM visits GROUP BY dt, ch
