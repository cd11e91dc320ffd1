WITH deliveries AS (SELECT feed_id, count(*) AS copies FROM sales_feed GROUP BY ALL)
SELECT
    date_trunc('hour', received_at) AS hour_start,
    sum(copies)::BIGINT AS delivered_rows,
    count(*) AS messages,
    count(*) FILTER (NOT is_fact) AS rejected,
    count(*) FILTER (product_key IS NOT NULL AND known IS NULL) AS unknown_products,
    count(*) FILTER (received_at::DATE - order_day > 3) AS late_messages
FROM messages
JOIN deliveries USING (feed_id)
LEFT JOIN (SELECT DISTINCT product_key, true AS known FROM products) USING (product_key)
GROUP BY ALL
