SELECT
    source_table, date_key, order_number, order_line_item, product_key, customer_key, territory_key,
    [name FOR name IN [
        CASE WHEN order_line_item IS NULL THEN 'order_line_item' END,
        CASE WHEN order_number IS NULL THEN 'order_number' END,
        CASE WHEN territory_key IS NULL THEN 'territory_key' END
    ] IF name IS NOT NULL] AS null_columns,
    territory_key IS NULL OR order_number IS NULL AS sales_key_missing
FROM facts
WHERE territory_key IS NULL OR order_number IS NULL OR order_line_item IS NULL
