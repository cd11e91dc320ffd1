SELECT
    order_number, order_line_item, feed_id, received_at, date_key, product_key, customer_key,
    territory_key, order_quantity, sales_amount
FROM current_lines
