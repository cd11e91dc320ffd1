SELECT
    year,
    product_category_name,
    country,
    count(*) AS line_count,
    sum(sales_amount) AS total_sales,
    sum(profit_amount) AS total_profit,
    count(DISTINCT customer_key) AS customer_count
FROM facts
JOIN dim_date USING (date_key)
JOIN dim_product USING (product_key)
JOIN dim_territory USING (territory_key)
GROUP BY CUBE (year, product_category_name, country)
HAVING count(*) > 0
