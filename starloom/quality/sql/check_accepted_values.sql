SELECT column_name, bad_value, count(*) AS row_count, min(customer_key) AS first_customer_key
FROM (
    SELECT 'marital_status', marital_status, customer_key FROM customers
    WHERE marital_status NOT IN ('M', 'S')
    UNION ALL SELECT 'gender', gender, customer_key FROM customers WHERE gender NOT IN ('M', 'F')
    UNION ALL SELECT 'birth_date', birth_date, customer_key FROM born_customers
    WHERE birth_date IS NOT NULL AND birthday IS NULL
) AS failing (column_name, bad_value, customer_key)
GROUP BY ALL
