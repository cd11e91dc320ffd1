SELECT
    feed_id, received_at, date_key, order_number, order_line_item, product_key, customer_key,
    territory_key, order_quantity, sales_amount, profit_amount, net_sales_amount
FROM messages
WHERE is_fact
