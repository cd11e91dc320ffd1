SELECT
    customer_key, email_address, marital_status, gender, education AS education_level, occupation,
    home_owner
FROM dim_customer
