SELECT
    month_key,
    count(*) FILTER (sign > 0) AS lines_added,
    count(*) FILTER (sign < 0) AS lines_removed,
    sum(sign * sales_amount) AS sales_change
FROM (
    SELECT month_key, sales_amount, 1 AS sign FROM current_lines
    UNION ALL
    SELECT month_key, sales_amount, -1
    FROM facts SEMI JOIN current_lines USING (order_number, order_line_item)
)
GROUP BY ALL
