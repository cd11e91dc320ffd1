SELECT
    month_key,
    product_key,
    count(*) AS line_count,
    sum(order_quantity)::BIGINT AS units_sold,
    sum(sales_amount) AS total_sales
FROM merged_facts
GROUP BY ALL
