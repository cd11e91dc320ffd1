WITH homes AS (SELECT customer_key, min(city) AS city FROM customers GROUP BY ALL)
SELECT
    year(order_day)::INTEGER AS year,
    CASE WHEN moved.update_id IS NULL THEN homes.city ELSE moved.city END AS city,
    count(*) AS line_count,
    count(DISTINCT facts.customer_key) AS customer_count,
    sum(sales_amount) AS total_sales
FROM facts
ASOF LEFT JOIN customer_states moved
    ON moved.customer_key = facts.customer_key AND order_day::TIMESTAMP >= moved.valid_from
LEFT JOIN homes ON homes.customer_key = facts.customer_key
GROUP BY 1, 2
