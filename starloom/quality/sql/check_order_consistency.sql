SELECT * FROM (
    SELECT
        order_number,
        count(*) AS line_count,
        count(DISTINCT order_date) AS date_count,
        count(DISTINCT customer_key) AS customer_count,
        count(DISTINCT territory_key) AS territory_count,
        count(order_line_item) - count(DISTINCT order_line_item) AS repeated_lines,
        greatest(max(order_line_item), 0)
            - count(DISTINCT order_line_item) FILTER (order_line_item > 0) AS missing_lines
    FROM sales
    WHERE order_number IS NOT NULL
    GROUP BY ALL
)
WHERE date_count > 1 OR customer_count > 1 OR territory_count > 1
    OR repeated_lines > 0 OR missing_lines > 0
