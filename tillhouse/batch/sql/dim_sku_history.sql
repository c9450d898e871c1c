WITH states AS (
    SELECT id AS sku_id, NULL::BIGINT AS valid_from,
           struct_pack(sku_name, price, spu_id, tm_id, category3_id) AS state
    FROM dim_sku_info
    UNION ALL
    SELECT sku_id, ts_ms,
           CASE WHEN NOT deleted THEN struct_pack(sku_name, price, spu_id, tm_id, category3_id) END
    FROM ${sku_changes} QUALIFY seq = max(seq) OVER (PARTITION BY sku_id, ts_ms)
), turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY sku_id ORDER BY valid_from NULLS FIRST)
)
SELECT sku_id, valid_from,
       lead(valid_from) OVER (PARTITION BY sku_id ORDER BY valid_from NULLS FIRST) AS valid_to,
       state.*
FROM turns QUALIFY state IS NOT NULL
