WITH moves AS (
    SELECT nullif(page.last_page_id, '') AS from_page, page.page_id AS to_page, count(*) AS move_ct,
           count(DISTINCT mid) AS device_ct
    FROM ${page_views} WHERE page.page_id IS NOT NULL GROUP BY ALL
)
SELECT *, move_ct / sum(move_ct) OVER (PARTITION BY from_page) AS share FROM moves
