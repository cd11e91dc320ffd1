WITH changes AS (
    SELECT * FROM customer_states
    QUALIFY lag((city, marital_status, occupation)) OVER (
        PARTITION BY customer_key ORDER BY valid_from
    ) IS DISTINCT FROM (city, marital_status, occupation)
)
SELECT
    customer_key,
    valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    update_id,
    city,
    marital_status,
    occupation,
    lead(valid_from) OVER in_time IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_key ORDER BY valid_from)
