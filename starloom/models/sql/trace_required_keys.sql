SELECT source_table, count(*) AS row_count
FROM sales
WHERE order_date IS NOT NULL AND product_key IS NOT NULL AND customer_key IS NOT NULL
GROUP BY ALL
