WITH page_log AS ${logged_pages}
SELECT * FROM ${visitor_stats_stream}
