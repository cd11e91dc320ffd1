WITH keys AS (
    SELECT 'dim_customer' AS table_name, customer_key::VARCHAR AS value FROM dim_customer
    UNION ALL SELECT 'dim_product', product_key::VARCHAR FROM dim_product
    UNION ALL SELECT 'dim_territory', territory_key::VARCHAR FROM dim_territory
    UNION ALL SELECT 'dim_date', date_key::VARCHAR FROM dim_date
    UNION ALL
    SELECT
        'fact_sales',
        order_date || '/' || product_key || '/' || customer_key || '/' || territory_key || '/'
            || order_number
    FROM facts
),
counted AS (SELECT table_name, value, count(*) AS holders FROM keys GROUP BY ALL),
checks AS (
    SELECT table_name, column_name, unnest(['unique', 'not_null']) AS check_name
    FROM (VALUES
        ('dim_customer', 'customer_key'), ('dim_product', 'product_key'),
        ('dim_territory', 'territory_key'), ('dim_date', 'date_key'), ('fact_sales', 'sales_key')
    ) AS declared (table_name, column_name)
)
SELECT
    table_name,
    column_name,
    check_name,
    coalesce(sum(CASE
        WHEN check_name = 'unique' AND value IS NOT NULL AND holders > 1 THEN 1
        WHEN check_name = 'not_null' AND value IS NULL THEN holders
    END), 0)::BIGINT AS failures,
    failures = 0 AS passed
FROM checks LEFT JOIN counted USING (table_name)
GROUP BY table_name, column_name, check_name
