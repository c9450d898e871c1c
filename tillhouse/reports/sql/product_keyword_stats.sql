WITH worded AS (
    SELECT x.*, unnest(list_distinct(as_words(p.spu_name))) AS keyword
    FROM ${product_stats_daily} x
    JOIN dim_sku_info s ON s.id = x.sku_id JOIN dim_spu_info p ON p.id = s.spu_id
), credits AS (
    SELECT dt, keyword, unnest(['CLICK', 'CART', 'ORDER']) AS source,
           unnest([click_ct, cart_ct, order_ct]) AS n
    FROM worded
)
SELECT dt, keyword, source, sum(n)::BIGINT AS ct FROM credits WHERE n > 0 GROUP BY ALL
