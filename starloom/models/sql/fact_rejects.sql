SELECT * FROM (
    SELECT
        source_table,
        [reason FOR reason IN [
            CASE WHEN order_date IS NULL THEN 'null_order_date' END,
            CASE WHEN order_date IS NOT NULL AND NOT (
                regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
                AND try_cast(order_date AS DATE) IS NOT NULL
            ) THEN 'bad_order_date' END,
            CASE WHEN product_key IS NULL THEN 'null_product_key' END,
            CASE WHEN customer_key IS NULL THEN 'null_customer_key' END
        ] IF reason IS NOT NULL] AS reasons,
        * EXCLUDE (source_table)
    FROM sales
)
WHERE len(reasons) > 0
