SELECT
    customer_key, prefix, first_name, last_name,
    coalesce(nullif(prefix, '') || ' ', '') || first_name || ' ' || last_name AS full_name
FROM customers
