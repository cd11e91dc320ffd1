WITH current_customers AS (
    SELECT customer_key, city
    FROM (FROM customers UNION ALL BY NAME FROM customer_updates)
    QUALIFY row_number() OVER (
        PARTITION BY customer_key
        ORDER BY changed_at DESC NULLS LAST, update_id DESC, city NULLS LAST
    ) = 1
)
SELECT
    1 AS run_no, year, quarter, city,
    count(*) AS line_count,
    sum(sales_amount) AS total_sales,
    sum(profit_amount) AS total_profit
FROM merged_facts JOIN dim_date USING (date_key) JOIN current_customers USING (customer_key)
GROUP BY year, quarter, city
