SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INTEGER
        AS monetary_score
FROM (
    SELECT
        customer_key,
        (DATE '2018-01-01' - max(order_day))::INTEGER AS recency_days,
        count(DISTINCT order_number) AS order_count,
        sum(sales_amount) AS total_sales
    FROM facts
    WHERE order_day < DATE '2018-01-01'
    GROUP BY customer_key
)
