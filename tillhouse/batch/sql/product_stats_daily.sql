SELECT * EXCLUDE (window_start, ts) FROM ${product_totals} WHERE dt IS NOT NULL
