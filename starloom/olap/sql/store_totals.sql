SELECT
    customer_key,
    month_key,
    count(*) AS line_count,
    sum(order_quantity)::BIGINT AS units_sold,
    sum(sales_amount) AS total_sales,
    sum(profit_amount) AS total_profit
FROM facts
GROUP BY ALL
