SELECT order_date, date_key, count(*) AS row_count
FROM priced_lines
WHERE source_table <> 'sales_feed'
GROUP BY ALL
