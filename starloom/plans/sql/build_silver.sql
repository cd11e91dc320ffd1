WITH keys AS (
    SELECT 'dim_customer' AS table_name, customer_key AS key, 1 AS present FROM dim_customer
    UNION ALL SELECT 'dim_product', product_key, 1 FROM dim_product
    UNION ALL SELECT 'dim_territory', territory_key, 1 FROM dim_territory
    UNION ALL SELECT 'dim_date', date_key, 1 FROM dim_date
    UNION ALL SELECT 'fact_sales', date_key, 1 FROM facts
)
SELECT
    table_name,
    count(present) AS row_count,
    count(present) - count(key) AS null_keys,
    min(key) AS first_key,
    max(key) AS last_key
FROM (VALUES ('dim_customer'), ('dim_product'), ('dim_territory'), ('dim_date'), ('fact_sales'))
    AS models (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
