SELECT
    gender_desc,
    marital_status_desc,
    education,
    (floor(age / 10) * 10)::INTEGER AS age_group,
    count(DISTINCT customer_key) AS customer_count,
    sum(sales_amount) AS total_sales
FROM facts JOIN dim_customer USING (customer_key)
GROUP BY ALL
