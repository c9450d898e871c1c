SELECT shop_time(valid_ms)::DATE AS dt, count(*) AS line_ct, count(*) - count(line) AS null_ct,
       coalesce(sum(strlen(line)), 0)::BIGINT AS byte_ct,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT *, as_epoch_ms(received_ms) AS valid_ms FROM app_log)
GROUP BY dt
