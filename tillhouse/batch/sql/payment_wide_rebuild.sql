SELECT *, payment_create_time::DATE AS dt FROM ${payment_wide_stream}
