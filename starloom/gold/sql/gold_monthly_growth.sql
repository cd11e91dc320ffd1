WITH months AS (
    SELECT
        country,
        month_key,
        year(order_day) * 12 + month(order_day) AS number,
        sum(sales_amount) AS total_sales
    FROM facts JOIN dim_territory USING (territory_key)
    GROUP BY ALL
)
SELECT
    this.country,
    this.month_key,
    this.total_sales,
    m.total_sales AS prior_month_sales,
    y.total_sales AS prior_year_sales,
    CASE WHEN m.total_sales > 0
        THEN (this.total_sales - m.total_sales)::DOUBLE / m.total_sales::DOUBLE * 100
    END AS month_growth_percent,
    CASE WHEN y.total_sales > 0
        THEN (this.total_sales - y.total_sales)::DOUBLE / y.total_sales::DOUBLE * 100
    END AS year_growth_percent
FROM months this
LEFT JOIN months m ON m.country = this.country AND m.number = this.number - 1
LEFT JOIN months y ON y.country = this.country AND y.number = this.number - 12
