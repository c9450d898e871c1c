-- Clean lines with their device fields, the new-visitor flag repaired.
WITH fields AS (
    SELECT seq, doc,
           as_text(doc -> '$.common.ar') AS ar,
           as_text(doc -> '$.common.ba') AS ba,
           as_text(doc -> '$.common.ch') AS ch,
           as_text(doc -> '$.common.is_new') AS is_new,
           as_text(doc -> '$.common.md') AS md,
           as_text(doc -> '$.common.mid') AS mid,
           as_text(doc -> '$.common.os') AS os,
           as_text(doc -> '$.common.uid') AS uid,
           as_text(doc -> '$.common.vc') AS vc,
           as_integer(doc ->> '$.ts') AS ts,
           coalesce(len(json_keys(doc, '$.start')) > 0, false) AS is_start
    FROM ${log_lines}
    WHERE reason IS NULL
)
SELECT * REPLACE (
    CASE WHEN is_new = '1' AND seq > min(seq) OVER (PARTITION BY mid, is_new) THEN '0'
         ELSE is_new END AS is_new,
    as_epoch_ms(ts) AS ts)
FROM fields
