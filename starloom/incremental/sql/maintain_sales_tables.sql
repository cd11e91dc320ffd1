SELECT store, month_key, count(*) AS line_count, sum(sales_amount) AS total_sales
FROM (SELECT unnest(['facts', 'summary']) AS store, month_key, sales_amount FROM merged_facts)
GROUP BY store, month_key
UNION ALL
SELECT 'quarantine', NULL, count(*), NULL
FROM priced_lines
WHERE NOT is_fact
    OR source_table = 'sales_feed' AND (order_number IS NULL OR order_line_item IS NULL)
