SELECT *, create_date::DATE AS dt FROM ${order_wide_stream}
