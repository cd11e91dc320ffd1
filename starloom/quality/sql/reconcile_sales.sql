WITH stages AS (
    SELECT 'raw' AS stage, source_table, sales_amount FROM priced_lines
    UNION ALL SELECT 'fact', source_table, sales_amount FROM facts
    UNION ALL
    SELECT 'matched', source_table, sales_amount
    FROM facts
    SEMI JOIN dim_date USING (date_key)
    SEMI JOIN products USING (product_key)
    SEMI JOIN customers USING (customer_key)
    SEMI JOIN dim_territory USING (territory_key)
    UNION ALL
    SELECT 'joined', source_table, sales_amount
    FROM facts
    JOIN dim_date USING (date_key)
    JOIN products USING (product_key)
    JOIN customers USING (customer_key)
    JOIN dim_territory USING (territory_key)
)
SELECT
    source_table,
    count(*) FILTER (stage = 'raw') AS raw_rows,
    count(*) FILTER (stage = 'fact') AS fact_rows,
    count(*) FILTER (stage = 'matched') AS matched_rows,
    count(*) FILTER (stage = 'joined') AS joined_rows,
    coalesce(sum(sales_amount) FILTER (stage = 'raw'), 0) AS raw_sales,
    coalesce(sum(sales_amount) FILTER (stage = 'fact'), 0) AS fact_sales,
    coalesce(sum(sales_amount) FILTER (stage = 'matched'), 0) AS matched_sales,
    coalesce(sum(sales_amount) FILTER (stage = 'joined'), 0) AS joined_sales
FROM (VALUES ('sales_2015'), ('sales_2016'), ('sales_2017')) AS years (source_table)
LEFT JOIN stages USING (source_table)
GROUP BY source_table
