SELECT
    order_number, order_line_item, date_key, product_key, customer_key, territory_key,
    order_quantity, sales_amount, feed_id
FROM merged_facts
