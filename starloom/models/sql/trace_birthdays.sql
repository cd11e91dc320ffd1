SELECT birth_date, coalesce(birthday, DATE '1900-01-01') AS parsed, count(*) AS row_count
FROM born_customers
GROUP BY ALL
