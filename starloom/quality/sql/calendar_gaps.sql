WITH span AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS day
    FROM facts
),
missing AS (
    SELECT day, day - (row_number() OVER (ORDER BY day))::INTEGER AS run
    FROM span ANTI JOIN calendar_days USING (day)
)
SELECT
    min(day) AS first_day,
    max(day) AS last_day,
    count(DISTINCT day)::INTEGER AS day_count,
    count(order_day) AS line_count,
    coalesce(sum(sales_amount), 0) AS lost_sales
FROM missing LEFT JOIN facts ON order_day = day
GROUP BY run
