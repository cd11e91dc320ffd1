SELECT
    (year(day) * 10000 + month(day) * 100 + day(day))::INTEGER AS date_key,
    year(day)::INTEGER AS year,
    quarter(day)::INTEGER AS quarter,
    month(day)::INTEGER AS month,
    monthname(day) AS month_name
FROM (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY)) AS day FROM facts
)
