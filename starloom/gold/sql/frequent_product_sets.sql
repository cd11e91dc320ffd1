WITH total AS (SELECT count(DISTINCT order_number) AS baskets FROM basket_items),
bar AS (SELECT greatest(5, (baskets + 1999) // 2000) AS orders FROM total),
-- Each level lists the frequent sets in every basket, and extends those of the level before.
twos AS (
    SELECT order_number, [a.product_key, b.product_key] AS product_keys
    FROM basket_items a JOIN basket_items b USING (order_number)
    WHERE a.product_key < b.product_key
    QUALIFY count(*) OVER (PARTITION BY product_keys) >= (SELECT orders FROM bar)
),
threes AS (
    SELECT order_number, list_append(twos.product_keys, product_key) AS product_keys
    FROM twos JOIN basket_items USING (order_number)
    WHERE product_key > twos.product_keys[2]
    QUALIFY count(*) OVER (PARTITION BY twos.product_keys, product_key) >= (SELECT orders FROM bar)
),
fours AS (
    SELECT order_number, list_append(threes.product_keys, product_key) AS product_keys
    FROM threes JOIN basket_items USING (order_number)
    WHERE product_key > threes.product_keys[3]
    QUALIFY count(*) OVER (PARTITION BY threes.product_keys, product_key)
        >= (SELECT orders FROM bar)
)
SELECT
    product_keys,
    len(product_keys)::INTEGER AS set_size,
    count(*) AS order_count,
    count(*) / (SELECT baskets FROM total) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY product_keys
