SELECT customer_key AS id, full_name AS name, email_address AS email, city FROM dim_customer
