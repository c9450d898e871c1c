WITH latest AS (
    SELECT as_id(pk) AS id, after_row AS image, seq FROM ${shop_changes}
    WHERE table_name = 'user_info' AND op <> 'd' AND id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY id)
)
SELECT *, 'kept' AS outcome, NULL::BIGINT AS last_seq
FROM dim_user_info WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id, image['login_name'], image['nick_name'], image['user_level'], image['birthday'],
       image['gender'], image['create_time'],
       CASE WHEN id IN (SELECT id FROM dim_user_info) THEN 'updated' ELSE 'inserted' END, seq
FROM latest
