SELECT window_start::VARCHAR AS stt, (window_start + INTERVAL 10 SECOND)::VARCHAR AS edt,
       province_id, p.dim_name AS province_name, p.area_code AS province_area_code,
       p.iso_code AS province_iso_code, p.iso_3166_2 AS province_3166_2_code,
       sum(split_total_amount)::DECIMAL(28, 2) AS order_amount, count(*) AS order_count, dt
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, t) AS window_start FROM ${order_lines}) l
LEFT JOIN dim_base p ON p.base_table = 'base_province' AND p.id = l.province_id
GROUP BY ALL
