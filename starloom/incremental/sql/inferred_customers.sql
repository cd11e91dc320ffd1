SELECT
    customer_key,
    'Unknown' AS full_name,
    min(order_day) AS first_order_date,
    count(*) AS line_count,
    sum(sales_amount) AS total_sales,
    resolved_at
FROM facts
ANTI JOIN customers USING (customer_key)
LEFT JOIN (SELECT customer_key, min(changed_at) AS resolved_at FROM customer_updates GROUP BY ALL)
    USING (customer_key)
GROUP BY customer_key, resolved_at
