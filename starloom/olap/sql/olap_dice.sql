SELECT month_name, city, sum(sales_amount) AS sales, sum(profit_amount) AS profit
FROM facts
JOIN dim_date USING (date_key)
JOIN dim_product USING (product_key)
JOIN dim_territory USING (territory_key)
JOIN dim_customer USING (customer_key)
WHERE year = 2016 AND quarter = 1 AND product_category_name = 'Bikes' AND country = 'United States'
GROUP BY ALL
ORDER BY sales DESC, month_name, city NULLS LAST
