SELECT
    order_number, order_line_item, order_quantity, unit_price, product_standard_cost, sales_amount,
    total_cost, profit_amount
FROM facts
