WITH days AS (
    SELECT 'sales' AS source_name, order_day AS day FROM priced_lines
    WHERE source_table <> 'sales_feed'
    UNION ALL SELECT 'calendar', day FROM calendar JOIN calendar_days ON calendar_date = day::VARCHAR
    UNION ALL SELECT 'sales_feed', received_at::DATE FROM sales_feed
    UNION ALL SELECT 'customer_updates', changed_at::DATE FROM customer_updates
)
SELECT
    source_name,
    max(day) FILTER (day <= DATE '2018-01-01') AS latest_day,
    (DATE '2018-01-01' - latest_day)::INTEGER AS lag_days,
    count(*) FILTER (day > DATE '2018-01-01') AS future_rows,
    coalesce(lag_days <= 2, false) AS passed
FROM (VALUES ('sales'), ('calendar'), ('sales_feed'), ('customer_updates')) AS dated (source_name)
LEFT JOIN days USING (source_name)
GROUP BY source_name
