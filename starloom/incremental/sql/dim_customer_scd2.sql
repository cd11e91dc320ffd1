WITH first_states AS (
    SELECT customer_key, city, marital_status, occupation
    FROM dim_customer
    WHERE customer_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_key ORDER BY city NULLS LAST, marital_status, occupation
    ) = 1
),
changes AS (
    SELECT * FROM (FROM first_states UNION ALL BY NAME FROM customer_states)
    QUALIFY lag((city, marital_status, occupation)) OVER (
        PARTITION BY customer_key ORDER BY valid_from NULLS FIRST
    ) IS DISTINCT FROM (city, marital_status, occupation)
)
SELECT
    customer_key,
    (row_number() OVER in_time)::INTEGER AS version_no,
    city,
    marital_status,
    occupation,
    valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    lead(valid_from) OVER in_time IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_key ORDER BY valid_from NULLS FIRST)
