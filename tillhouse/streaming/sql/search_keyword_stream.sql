WITH keywords AS (
    SELECT time_bucket(INTERVAL 10 SECOND, t) AS window_start,
           unnest(as_words(page.item)) AS keyword
    FROM ${page_views} WHERE page.item_type = 'keyword'
)
SELECT window_start::VARCHAR AS stt, (window_start + INTERVAL 10 SECOND)::VARCHAR AS edt,
       keyword, 'SEARCH' AS source, count(*) AS ct
FROM keywords GROUP BY window_start, keyword
