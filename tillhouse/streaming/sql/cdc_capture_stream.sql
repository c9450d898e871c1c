SELECT seq, 'shop' AS database_name, table_name, change_type,
       coalesce(before_row, MAP {}) AS before_row, coalesce(after_row, MAP {}) AS after_row
FROM ${shop_changes}
