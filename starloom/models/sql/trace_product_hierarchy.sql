SELECT
    s.product_subcategory_key,
    s.subcategory_name AS product_subcategory_name,
    c.product_category_key,
    c.category_name AS product_category_name,
    count(*) AS row_count
FROM sales
JOIN products p USING (product_key)
LEFT JOIN product_subcategories s ON s.product_subcategory_key = p.product_subcategory_key
LEFT JOIN product_categories c ON c.product_category_key = s.product_category_key
GROUP BY ALL
