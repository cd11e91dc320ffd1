SELECT
    product_category_name,
    sum(CASE WHEN year = 2015 THEN sales_amount ELSE 0 END) AS sales_2015,
    sum(CASE WHEN year = 2016 THEN sales_amount ELSE 0 END) AS sales_2016,
    sum(CASE WHEN year = 2017 THEN sales_amount ELSE 0 END) AS sales_2017
FROM facts JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
GROUP BY ALL
ORDER BY product_category_name
