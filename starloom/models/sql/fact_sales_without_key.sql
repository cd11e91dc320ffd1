-- The fact table but for `sales_key`, whose value is a hash that only Spark computes.
SELECT
    date_key, product_key, customer_key, territory_key, order_number, order_line_item,
    order_quantity, unit_price, product_standard_cost, sales_amount, total_cost, profit_amount,
    discount_amount, tax_amount, freight, net_sales_amount,
    CASE WHEN sales_amount > 0 THEN profit_amount::DOUBLE / sales_amount::DOUBLE * 100 ELSE 0 END
        AS profit_margin_percent,
    order_date,
    TIMESTAMP '2018-01-01' AS load_date
FROM facts
