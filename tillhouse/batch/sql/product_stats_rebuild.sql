SELECT *, stt::DATE AS dt FROM ${product_stats_stream}
