SELECT *, sales_amount - discount_amount + tax_amount + freight AS order_total
FROM (
    SELECT
        order_number,
        min(order_day) AS order_day,
        min(customer_key) AS customer_key,
        count(*) AS line_count,
        count(DISTINCT product_key) AS product_count,
        sum(order_quantity)::BIGINT AS units,
        sum(sales_amount) AS sales_amount,
        sum(discount_amount) AS discount_amount,
        sum(tax_amount) AS tax_amount,
        sum(freight) AS freight,
        sum(profit_amount) AS profit_amount
    FROM facts
    WHERE order_number IS NOT NULL
    GROUP BY order_number
)
