SELECT seq, reason, line FROM ${log_lines} WHERE reason IS NOT NULL
