SELECT
    source_table,
    month_key,
    count(*) AS line_count,
    sum(sales_amount) AS total_sales,
    sum(profit_amount) AS total_profit
FROM facts
GROUP BY ALL
