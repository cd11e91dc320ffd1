SELECT
    year,
    country,
    count(*) AS line_count,
    sum(order_quantity)::BIGINT AS units_sold,
    sum(sales_amount) AS total_sales,
    sum(profit_amount) AS total_profit
FROM facts JOIN dim_date USING (date_key) JOIN dim_territory USING (territory_key)
GROUP BY ALL
ORDER BY total_sales DESC, year, country
