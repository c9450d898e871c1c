WITH baskets AS (
    SELECT order_id, sku_id, count(*) OVER (PARTITION BY sku_id) AS basket_ct
    FROM order_detail WHERE order_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY order_id, sku_id
)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS pair_ct,
       a.basket_ct AS a_ct, b.basket_ct AS b_ct,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a_ct * b_ct) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY sku_a, sku_b, a_ct, b_ct HAVING count(*) >= 2
