SELECT * FROM (
    SELECT
        customer_key,
        city,
        coalesce(marital_status, 'U') AS marital_status,
        coalesce(occupation, 'Unknown') AS occupation,
        coalesce(email_address, '') AS email_address,
        changed_at,
        update_id
    FROM (FROM customers UNION ALL BY NAME FROM customer_updates)
    WHERE customer_key IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY customer_key
    ORDER BY changed_at DESC NULLS LAST, update_id DESC,
        city NULLS LAST, marital_status, occupation, email_address
) = 1
