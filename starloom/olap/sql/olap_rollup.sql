SELECT year, quarter, sum(sales_amount) AS total_sales, sum(profit_amount) AS total_profit
FROM facts JOIN dim_date USING (date_key)
GROUP BY ALL
ORDER BY year, quarter
