SELECT customer_key, first_name, last_name, occupation, city
FROM dim_customer
WHERE marital_status = 'M' AND home_owner = 'Y'
