WITH done AS (
    SELECT seq, generate_subscripts(actions, 1)::INT AS position, mid, uid, page.page_id, ts,
           unnest(actions) AS a
    FROM ${page_views}
)
SELECT seq, position, mid, uid, page_id, a.action_id, a.item, a.item_type,
       CASE WHEN a.item_type = 'sku_id' THEN as_id(a.item) END AS sku_id,
       coalesce(as_epoch_ms(a.ts), ts) AS action_ts, shop_time(action_ts)::DATE AS dt
FROM done WHERE a IS NOT NULL
