SELECT
    order_day AS sales_date,
    product_category_name,
    count(*) AS line_count,
    sum(sales_amount) AS total_sales
FROM current_lines JOIN dim_product USING (product_key)
GROUP BY ALL
