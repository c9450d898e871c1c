WITH placed AS (
    SELECT clicked_sku AS sku_id,
           time_bucket(INTERVAL 10 MINUTE, t) - to_minutes(unnest(range(0, 60, 10))) AS window_start
    FROM ${page_views} WHERE clicked_sku IS NOT NULL
)
SELECT window_start::VARCHAR AS stt, (window_start + INTERVAL 1 HOUR)::VARCHAR AS edt,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, sku_id)::INT AS rank_no,
       sku_id, count(*) AS click_ct
FROM placed GROUP BY window_start, sku_id
QUALIFY rank_no <= 10
