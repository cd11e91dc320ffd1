SELECT 'calendar' AS table_name, count(*) AS row_count FROM calendar
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'product_subcategories', count(*) FROM product_subcategories
UNION ALL SELECT 'product_categories', count(*) FROM product_categories
UNION ALL SELECT 'territories', count(*) FROM territories
UNION ALL SELECT 'sales_2015', count(*) FROM sales_2015
UNION ALL SELECT 'sales_2016', count(*) FROM sales_2016
UNION ALL SELECT 'sales_2017', count(*) FROM sales_2017
