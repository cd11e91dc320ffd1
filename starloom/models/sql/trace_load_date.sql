SELECT source_table, TIMESTAMP '2018-01-01' AS load_date, count(*) AS row_count
FROM sales
GROUP BY source_table
