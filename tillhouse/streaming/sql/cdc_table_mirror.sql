SELECT table_name, pk, after_row AS attrs, seq AS last_seq
FROM ${shop_changes}
WHERE pk IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY table_name, pk) AND op <> 'd'
