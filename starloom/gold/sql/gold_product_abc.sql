WITH ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS position,
        sum(greatest(revenue, 0)) OVER best_first AS earned,
        sum(greatest(revenue, 0)) OVER () AS total
    FROM (
        SELECT product_key, sum(sales_amount) AS revenue, sum(profit_amount) AS profit
        FROM facts GROUP BY ALL
    )
    WINDOW best_first AS (ORDER BY revenue DESC, product_key)
)
SELECT
    product_key,
    revenue,
    profit,
    CASE WHEN revenue > 0 THEN profit::DOUBLE / revenue::DOUBLE * 100 ELSE 0 END AS margin_percent,
    position,
    CASE WHEN revenue > 0 THEN earned::DOUBLE / total::DOUBLE END AS cumulative_share,
    CASE
        WHEN revenue <= 0 THEN 'C'
        WHEN (earned - revenue) * 100 < total * 80 THEN 'A'
        WHEN (earned - revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
