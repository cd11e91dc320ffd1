SELECT * EXCLUDE (source_table), source_table FROM sales
