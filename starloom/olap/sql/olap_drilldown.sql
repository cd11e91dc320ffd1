SELECT
    product_category_name,
    product_name,
    sum(order_quantity)::BIGINT AS units_sold,
    sum(sales_amount) AS revenue
FROM facts JOIN dim_product USING (product_key)
WHERE product_category_name = 'Bikes'
GROUP BY ALL
ORDER BY revenue DESC, product_name NULLS LAST
LIMIT 10
