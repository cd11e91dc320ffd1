WITH held AS (SELECT product_key, count(*) AS orders FROM basket_items GROUP BY ALL),
pairs AS (
    SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS pair_orders
    FROM basket_items a JOIN basket_items b USING (order_number)
    WHERE a.product_key < b.product_key
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT
    pairs.*,
    a.orders AS orders_a,
    b.orders AS orders_b,
    pair_orders / a.orders AS confidence,
    pair_orders * (SELECT count(DISTINCT order_number) FROM basket_items) / (a.orders * b.orders)
        AS lift
FROM pairs JOIN held a ON a.product_key = product_a JOIN held b ON b.product_key = product_b
