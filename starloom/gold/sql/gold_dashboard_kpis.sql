SELECT
    month_key,
    sum(sales_amount) AS total_sales,
    sum(net_sales_amount) AS net_sales,
    sum(profit_amount) AS total_profit,
    CASE WHEN total_sales > 0 THEN total_profit::DOUBLE / total_sales::DOUBLE * 100 ELSE 0 END
        AS margin_percent,
    count(DISTINCT order_number) AS order_count,
    count(DISTINCT customer_key) AS customer_count,
    count(DISTINCT customer_key) FILTER (month_key = first_month) AS new_customers,
    net_sales::DOUBLE / nullif(order_count, 0) AS average_order_value
FROM (SELECT *, min(month_key) OVER (PARTITION BY customer_key) AS first_month FROM facts)
GROUP BY month_key
