SELECT
    order_number, order_line_item, date_key, year, quarter, product_key, product_name,
    product_category_name, customer_key, city, territory_key, country, order_quantity, sales_amount
FROM facts
JOIN dim_date USING (date_key)
JOIN dim_product USING (product_key)
JOIN dim_territory USING (territory_key)
JOIN dim_customer USING (customer_key)
