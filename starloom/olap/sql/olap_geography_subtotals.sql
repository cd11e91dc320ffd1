WITH levels AS (
    SELECT
        ((continent IS NOT NULL)::INTEGER + (country IS NOT NULL)::INTEGER
            + (region IS NOT NULL)::INTEGER) AS depth,
        *
    FROM (
        SELECT continent, country, region, sum(sales_amount) AS total_sales
        FROM facts JOIN dim_territory USING (territory_key)
        GROUP BY ROLLUP (continent, country, region)
        HAVING count(*) > 0
    )
)
SELECT child.*, child.total_sales::DOUBLE / nullif(parent.total_sales, 0)::DOUBLE AS share_of_parent
FROM levels child
LEFT JOIN levels parent
    ON parent.depth = child.depth - 1
    AND (parent.depth < 1 OR parent.continent = child.continent)
    AND (parent.depth < 2 OR parent.country = child.country)
