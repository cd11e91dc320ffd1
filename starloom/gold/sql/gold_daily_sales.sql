WITH sold AS (
    SELECT order_day AS sales_date, product_category_name, sum(sales_amount) AS sales
    FROM facts JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
    GROUP BY ALL
),
grid AS (
    SELECT day AS sales_date, unnest((SELECT list(DISTINCT product_category_name) FROM sold))
        AS product_category_name
    FROM calendar_days
)
SELECT
    sales_date,
    product_category_name,
    coalesce(sales, 0) AS day_sales,
    sum(day_sales) OVER (
        PARTITION BY product_category_name ORDER BY sales_date
        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
    ) AS week_sales,
    sum(day_sales) OVER (PARTITION BY product_category_name, year(sales_date) ORDER BY sales_date)
        AS ytd_sales
FROM grid LEFT JOIN sold USING (sales_date, product_category_name)
