WITH list_prices AS (
    SELECT product_key, max(try_cast(product_price::VARCHAR AS DECIMAL(18, 4))) AS list_price
    FROM products GROUP BY ALL
)
SELECT
    product_key,
    list_price,
    count(*) AS line_count,
    count(*) FILTER (unit_price < list_price) AS below_list,
    count(*) FILTER (unit_price > list_price) AS above_list,
    sum(order_quantity * (unit_price::DECIMAL(38, 4) - list_price)) AS revenue_gap
FROM facts JOIN list_prices USING (product_key)
WHERE has_price
GROUP BY product_key, list_price
HAVING below_list + above_list > 0
