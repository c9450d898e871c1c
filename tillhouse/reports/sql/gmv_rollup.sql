SELECT (3 - grouping(category3_id) - grouping(tm_id) - grouping(spu_id))::INT AS level,
       category3_id, tm_id, spu_id, coalesce(sum(order_price), 0)::DECIMAL(28, 2) AS gmv,
       coalesce(sum(split_total_amount), 0)::DECIMAL(28, 2) AS net_amount,
       count(DISTINCT order_id) AS order_ct, count(DISTINCT user_id) AS buyer_ct
FROM ${classified_lines} GROUP BY ROLLUP (category3_id, tm_id, spu_id) HAVING count(*) > 0
