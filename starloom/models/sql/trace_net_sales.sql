SELECT order_number, order_line_item, sales_amount, discount_amount, net_sales_amount FROM facts
