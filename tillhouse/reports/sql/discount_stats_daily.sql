SELECT dt, category3_id,
       coalesce(sum(order_price::DECIMAL(38, 2) * sku_num), 0)::DECIMAL(28, 2) AS list_amount,
       coalesce(sum(split_activity_amount), 0)::DECIMAL(28, 2) AS activity_amount,
       coalesce(sum(split_coupon_amount), 0)::DECIMAL(28, 2) AS coupon_amount,
       count(DISTINCT order_id) AS order_ct,
       count(DISTINCT order_id) FILTER (split_activity_amount > 0 OR split_coupon_amount > 0)
           AS discounted_order_ct,
       (activity_amount + coupon_amount)::DOUBLE / nullif(list_amount, 0) AS discount_rate
FROM ${classified_lines} GROUP BY dt, category3_id
