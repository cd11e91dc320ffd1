SELECT child_table, child_column, orphan_value, count(*) AS row_count
FROM (
    SELECT 'fact_sales', 'product_key', product_key::VARCHAR
    FROM facts ANTI JOIN products USING (product_key)
    UNION ALL SELECT 'fact_sales', 'customer_key', customer_key::VARCHAR
    FROM facts ANTI JOIN customers USING (customer_key)
    UNION ALL SELECT 'fact_sales', 'territory_key', territory_key::VARCHAR
    FROM facts ANTI JOIN territories ON territory_key = sales_territory_key
    UNION ALL SELECT 'fact_sales', 'order_date', order_date
    FROM facts ANTI JOIN calendar ON order_date = calendar_date
    UNION ALL SELECT 'products', 'product_subcategory_key', product_subcategory_key::VARCHAR
    FROM products ANTI JOIN product_subcategories USING (product_subcategory_key)
    UNION ALL SELECT 'product_subcategories', 'product_category_key', product_category_key::VARCHAR
    FROM product_subcategories ANTI JOIN product_categories USING (product_category_key)
) AS orphans (child_table, child_column, orphan_value)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
