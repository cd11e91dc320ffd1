WITH rewritten AS (
    SELECT *, CASE
        WHEN regexp_full_match(
            order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
        ) THEN try_strptime(left(order_date, 10), '%Y-%m-%d')
        WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(order_date, '%m/%d/%Y')
        WHEN regexp_full_match(order_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
            THEN try_strptime(order_date, '%d.%m.%Y')
    END AS day_read
    FROM priced_lines
    WHERE source_table <> 'sales_feed' AND product_key IS NOT NULL AND customer_key IS NOT NULL
)
SELECT
    source_table, order_date, strftime(day_read, '%Y%m%d')::INTEGER AS date_key,
    order_number, order_line_item, product_key, customer_key, territory_key,
    order_quantity, sales_amount
FROM rewritten
WHERE year(day_read) >= 1
