WITH followed AS (
    SELECT page.page_id, displays,
           CASE WHEN lead(ts) OVER device - ts <= 1800000 THEN lead(clicked_sku) OVER device
                END AS next_sku
    FROM ${page_views} WINDOW device AS (PARTITION BY mid ORDER BY ts, seq)
)
SELECT page_id, d.display_type, d.display_order, count(*) AS display_ct,
       count(*) FILTER (as_id(d.item) = next_sku) AS click_ct, click_ct / display_ct AS click_rate
FROM (SELECT page_id, next_sku, unnest(displays) AS d FROM followed)
WHERE d.item_type = 'sku_id' AND as_id(d.item) IS NOT NULL
GROUP BY page_id, d.display_type, d.display_order
