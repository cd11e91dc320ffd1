WITH keyed AS (
    SELECT 'calendar' AS table_name, calendar_date AS key_value, to_json(t) AS content
    FROM calendar t
    UNION ALL SELECT 'customers', customer_key::VARCHAR, to_json(t) FROM customers t
    UNION ALL SELECT 'products', product_key::VARCHAR, to_json(t) FROM products t
    UNION ALL SELECT 'product_subcategories', product_subcategory_key::VARCHAR, to_json(t)
    FROM product_subcategories t
    UNION ALL SELECT 'product_categories', product_category_key::VARCHAR, to_json(t)
    FROM product_categories t
    UNION ALL SELECT 'territories', sales_territory_key::VARCHAR, to_json(t) FROM territories t
    UNION ALL SELECT 'sales', order_number || '/' || order_line_item, to_json(t)
    FROM (SELECT * EXCLUDE (source_table) FROM sales) t
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS variant_count
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
