-- Page views with their shop time, entry flag and clicked sku.
SELECT *, shop_time(valid_ts) AS t, shop_time(valid_ts)::DATE AS dt,
       coalesce(page.last_page_id, '') = '' AS is_entry,
       CASE WHEN page.page_id = 'good_detail' AND page.item_type = 'sku_id'
            THEN as_id(page.item) END AS clicked_sku
FROM (SELECT *, as_epoch_ms(ts) AS valid_ts FROM page_log)
WHERE mid IS NOT NULL AND page IS NOT NULL AND valid_ts IS NOT NULL
