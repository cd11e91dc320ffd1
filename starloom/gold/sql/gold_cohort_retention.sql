WITH cohorts AS (
    SELECT customer_key, min(month_key) AS cohort_month, min(order_day) AS first_day
    FROM facts GROUP BY ALL
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT
    cohort_month,
    (12 * (year(order_day) - year(first_day)) + month(order_day) - month(first_day))::INTEGER
        AS months_since,
    count(DISTINCT customer_key) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention,
    sum(sales_amount) AS total_sales
FROM facts JOIN cohorts USING (customer_key) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
