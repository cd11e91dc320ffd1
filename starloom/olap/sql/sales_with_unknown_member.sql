WITH members AS (
    SELECT territory_key, min(geography_path) AS geography_path
    FROM dim_territory WHERE territory_key <> -1 GROUP BY ALL
    UNION ALL SELECT -1, 'Unknown > Unknown > Unknown'
),
assigned AS (
    SELECT coalesce(members.territory_key, -1) AS territory_key, sales_amount
    FROM facts LEFT JOIN members ON members.territory_key = facts.territory_key
)
SELECT
    territory_key,
    geography_path,
    count(sales_amount) AS line_count,
    coalesce(sum(sales_amount), 0) AS total_sales
FROM members LEFT JOIN assigned USING (territory_key)
GROUP BY ALL
