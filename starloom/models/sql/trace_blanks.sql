SELECT city, coalesce(nullif(city, ''), 'Unknown') AS label, count(*) AS row_count
FROM customers
GROUP BY ALL
