SELECT geography_path, count(*) AS row_count
FROM sales JOIN dim_territory USING (territory_key)
GROUP BY ALL
