SELECT
    order_number, order_line_item, sales_amount, profit_amount,
    CASE WHEN sales_amount > 0 THEN profit_amount::DOUBLE / sales_amount::DOUBLE * 100 ELSE 0 END
        AS profit_margin_percent
FROM facts
