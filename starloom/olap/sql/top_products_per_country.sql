SELECT
    country,
    year,
    row_number() OVER (PARTITION BY country, year ORDER BY revenue DESC, product_key)::INTEGER
        AS position,
    product_key,
    units_sold,
    revenue
FROM (
    SELECT
        country,
        year(order_day)::INTEGER AS year,
        product_key,
        sum(order_quantity)::BIGINT AS units_sold,
        sum(sales_amount) AS revenue
    FROM facts JOIN dim_territory USING (territory_key)
    GROUP BY ALL
)
QUALIFY position <= 5
