SELECT product_category_name, country, sum(sales_amount) AS total_sales
FROM facts
JOIN dim_date USING (date_key)
JOIN dim_product USING (product_key)
JOIN dim_territory USING (territory_key)
WHERE year = 2016
GROUP BY ALL
ORDER BY total_sales DESC, product_category_name, country
