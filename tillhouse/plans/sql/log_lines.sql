-- Every raw line with its JSON document and, if it is unusable, the reason.
WITH parsed AS (
    SELECT *, regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g') AS skeleton
    FROM app_log
), documents AS (
    -- DuckDB also accepts trailing commas, NaN and Infinity, which are not standard JSON.
    SELECT seq, received_ms, line,
           CASE WHEN json_valid(line) AND NOT regexp_matches(skeleton, '(?i),\s*[\]}]|nan|inf')
                THEN line END::JSON AS doc
    FROM parsed
)
SELECT *,
       CASE WHEN line IS NULL OR regexp_full_match(line, '[ \t\r\n]*') THEN 'empty'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(doc, '$.common') IS DISTINCT FROM 'OBJECT' THEN 'no_common'
            WHEN as_text(doc -> '$.common.mid') IS NULL THEN 'no_mid' END AS reason
FROM documents
